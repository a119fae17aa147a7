-- Each screened ping with the step from its predecessor and its place in the track.
SELECT mmsi, ts, lat, lon, sog, ship_type, vessel_name,
       row_number() OVER track AS place,
       lag(ts) OVER track AS prev_ts,
       lag(lat) OVER track AS prev_lat,
       lag(lon) OVER track AS prev_lon,
       (epoch(ts) - epoch(prev_ts)) / 3600 AS dt_hours,
       distance_km(prev_lat, prev_lon, lat, lon) AS step_km,
       CASE WHEN dt_hours > 0 THEN step_km / dt_hours / 1.852 ELSE 0 END AS implied_knots
FROM screened_pings
WINDOW track AS (PARTITION BY mmsi ORDER BY ts, lat, lon, sog, ship_type NULLS FIRST)
