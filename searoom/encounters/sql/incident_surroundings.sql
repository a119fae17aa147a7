-- The located pings of third vessels from ten minutes before each incident to six hours after it.
SELECT mmsi_a, mmsi_b, mmsi, ts, is_service, epoch(ts) - epoch(moment_ts) AS delay_s,
       distance_km(lat, lon, mid_lat, mid_lon) * 1000 AS away_m
FROM closest_moment
JOIN judged_pings ON ts BETWEEN moment_ts - INTERVAL 10 MINUTE AND moment_ts + INTERVAL 6 HOUR
WHERE dist_m < 100 AND is_located AND mmsi NOT IN (mmsi_a, mmsi_b)
