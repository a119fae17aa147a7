-- The five closest qualifying pairs under each of the five rule sets.
SELECT right(scenario, 1)::INTEGER AS round_no,
       row_number() OVER (PARTITION BY scenario ORDER BY dist_m, mmsi_a, mmsi_b) AS pair_rank,
       mmsi_a, mmsi_b, dist_m AS min_dist_m, close_minutes
FROM scenario_pairs
WHERE scenario LIKE 'refinement %' AND if(scenario = 'refinement 0', close_minutes >= 2, qualifies)
QUALIFY pair_rank <= 5
