-- Each pair over all its close minutes.
SELECT mmsi_a, mmsi_b, min(min_dist_m) AS min_dist_m, count(*) AS close_minutes,
       avg(mean_sog_a) AS mean_sog_a, avg(mean_sog_b) AS mean_sog_b,
       count(*) BETWEEN 2 AND 30 AND round(least(avg(mean_sog_a), avg(mean_sog_b)), 9) >= 2
           AS qualifies
FROM pair_minutes
GROUP BY mmsi_a, mmsi_b
