-- Every close pair of moving transmitters with the first category that applies.
WITH traits AS (
    SELECT mmsi, bool_and(passes_ship_mmsi) AS is_ship, bool_or(is_service) AS is_service,
           bool_or(mobile_type = 'Class B') AS is_small
    FROM judged_pings
    WHERE passes_box AND passes_period AND passes_radius AND passes_min_speed
    GROUP BY mmsi
)
SELECT mmsi_a, mmsi_b,
       CASE WHEN NOT (a.is_ship AND b.is_ship) THEN 'non_ship'
            WHEN a.is_service OR b.is_service THEN 'service_craft'
            WHEN a.is_small OR b.is_small THEN 'small_craft'
            WHEN close_minutes > 30 THEN 'lying_together'
            WHEN slower_knots < 2 THEN 'slow'
            WHEN close_minutes = 1 THEN 'fleeting'
            ELSE 'unexplained' END AS category,
       dist_m AS min_dist_m, close_minutes
FROM scenario_pairs JOIN traits AS a ON a.mmsi = mmsi_a JOIN traits AS b ON b.mmsi = mmsi_b
WHERE scenario = 'all craft'
