-- The frames of each pair and minute.
SELECT mmsi_a, mmsi_b, t_min, count(*) AS frames, min(dist_m) AS min_dist_m,
       avg(sog_a) AS mean_sog_a, avg(sog_b) AS mean_sog_b
FROM close_pairs
GROUP BY ALL
