-- Distinct timely reports per area and sliding hour.
WITH windowed AS (
    SELECT DISTINCT area_id, mmsi, ts, lat, lon,
           time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM pings_in_areas
    WHERE file_day - ts::DATE IN (0, 1)
)
SELECT area_id, window_start, count(*) AS reports, count(DISTINCT mmsi) AS vessels
FROM windowed
GROUP BY ALL
