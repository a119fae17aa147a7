-- The clean pings with their voyage and the distance from their predecessor in it.
WITH chained AS (
    SELECT *, lag(lat) OVER track AS prev_lat, lag(lon) OVER track AS prev_lon,
           coalesce(epoch(ts) - epoch(lag(ts) OVER track) > 1800, true) AS starts
    FROM drop_gps_jumps
    WINDOW track AS (PARTITION BY mmsi ORDER BY ts, lat, lon, sog)
)
SELECT mmsi, ts, lat, lon, sog,
       count(*) FILTER (starts) OVER (PARTITION BY mmsi ORDER BY ts) AS voyage_no,
       CASE WHEN starts THEN 0 ELSE distance_km(prev_lat, prev_lon, lat, lon) END AS step_km
FROM chained
