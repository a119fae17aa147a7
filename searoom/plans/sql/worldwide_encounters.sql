-- The qualifying encounters of the whole feed.
SELECT mmsi_a, mmsi_b, moment_ts, lat_a, lon_a, lat_b, lon_b, (lat_a + lat_b) / 2 AS mid_lat,
       (lon_a + lon_b) / 2 + CASE WHEN abs(lon_a - lon_b) <= 180 THEN 0
                                  WHEN lon_a + lon_b < 0 THEN 180 ELSE -180 END AS mid_lon,
       dist_m, close_minutes
FROM scenario_pairs
WHERE scenario = 'worldwide' AND qualifies
