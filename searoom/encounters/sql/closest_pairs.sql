-- The hundred closest qualifying pairs.
SELECT mmsi_a, mmsi_b, min_dist_m, close_minutes, mean_sog_a, mean_sog_b,
       pair_rank, name_a, name_b, is_collision
FROM ranked_encounters JOIN pair_summary USING (mmsi_a, mmsi_b, close_minutes)
WHERE pair_rank <= 100
