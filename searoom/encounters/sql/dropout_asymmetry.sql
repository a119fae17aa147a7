-- How differently the two signals held up after each closest moment.
WITH counts AS (
    SELECT mmsi_a, mmsi_b, dist_m,
           count(*) FILTER (side = 'a' AND ts <= moment_ts) AS before_a,
           count(*) FILTER (side = 'a' AND ts > moment_ts) AS after_a,
           count(*) FILTER (side = 'b' AND ts <= moment_ts) AS before_b,
           count(*) FILTER (side = 'b' AND ts > moment_ts) AS after_b
    FROM encounter_sides JOIN full_pings USING (mmsi)
    WHERE abs(epoch(ts) - epoch(moment_ts)) <= 600
    GROUP BY ALL
)
SELECT *,
       CASE WHEN before_a > 0 THEN least(after_a / before_a, 1) END AS retention_a,
       CASE WHEN before_b > 0 THEN least(after_b / before_b, 1) END AS retention_b,
       abs(retention_a - retention_b) AS asymmetry,
       row_number() OVER (ORDER BY round(asymmetry, 9) DESC NULLS LAST, dist_m, mmsi_a, mmsi_b)
           AS pair_rank
FROM counts
