-- Each run of a pair's consecutive close minutes.
WITH runs AS (
    SELECT *, t_min - row_number() OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY t_min) AS run
    FROM pair_minutes
)
SELECT mmsi_a, mmsi_b, make_timestamp(min(t_min) * 60000000) AS start_ts,
       make_timestamp((max(t_min) + 1) * 60000000) AS end_ts,
       count(*) AS close_minutes, min(min_dist_m) AS min_dist_m,
       avg(mean_sog_a) AS mean_sog_a, avg(mean_sog_b) AS mean_sog_b,
       row_number() OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY run) AS episode_no,
       count(*) BETWEEN 2 AND 30 AND round(least(avg(mean_sog_a), avg(mean_sog_b)), 9) >= 2
           AS qualifies
FROM runs
GROUP BY mmsi_a, mmsi_b, run
