-- The clean pings among the timely ones.
WITH chained AS (
    SELECT *, lag(lat) OVER track AS prev_lat, lag(lon) OVER track AS prev_lon,
           (epoch(ts) - epoch(lag(ts) OVER track)) / 3600 AS dt_hours
    FROM timely_pings
    WHERE is_in_area AND is_moving
    WINDOW track AS (PARTITION BY mmsi ORDER BY ts, lat, lon, sog)
)
SELECT mmsi, ts, lat, lon, sog
FROM chained
WHERE coalesce(dt_hours, 0) = 0 OR distance_km(prev_lat, prev_lon, lat, lon) / dt_hours / 1.852 <= 60
