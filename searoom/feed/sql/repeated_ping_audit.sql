-- The seconds in which a vessel has several located pings.
WITH heard AS (
    SELECT *, min({'lat': lat, 'lon': lon}) OVER (PARTITION BY mmsi, ts) AS lowest
    FROM full_pings
    WHERE is_located
)
SELECT mmsi, ts, count(*) AS pings, count(DISTINCT (lat, lon)) AS positions,
       count(DISTINCT file_day) AS deliveries,
       max(distance_km(lowest.lat, lowest.lon, lat, lon) * 1000) AS spread_m,
       positions > 1 AS is_conflict
FROM heard
GROUP BY mmsi, ts
HAVING count(*) > 1
