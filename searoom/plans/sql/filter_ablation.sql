-- The qualifying pairs with each rule left out.
WITH admitted AS (
    SELECT *, (mmsi_a, mmsi_b) NOT IN (SELECT (mmsi_a, mmsi_b) FROM pair_summary WHERE qualifies)
              AS is_new
    FROM scenario_pairs
    WHERE (close_minutes >= 2 OR scenario = 'without min_minutes')
      AND (close_minutes <= 30 OR scenario = 'without max_minutes')
      AND (slower_knots >= 2 OR scenario = 'without mean_speed')
)
SELECT left_out, count(mmsi_a) OVER run AS qualifying_pairs,
       count(*) FILTER (is_new) OVER run AS new_pairs, mmsi_a, mmsi_b, dist_m AS min_dist_m
FROM optional_rules LEFT JOIN admitted ON scenario = 'without ' || left_out
WINDOW run AS (PARTITION BY left_out)
QUALIFY row_number() OVER (PARTITION BY left_out ORDER BY dist_m, mmsi_a, mmsi_b) = 1
