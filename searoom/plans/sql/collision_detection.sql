-- The closest qualifying encounter.
SELECT mmsi_a, mmsi_b, name_a, name_b, moment_ts, lat_a, lon_a, lat_b, lon_b,
       dist_m, close_minutes, is_collision
FROM ranked_encounters
WHERE pair_rank = 1
