-- The encounters with their vessels' names and their rank by distance.
SELECT encounter.*,
       coalesce(a.vessel_name, 'UNKNOWN') AS name_a, coalesce(b.vessel_name, 'UNKNOWN') AS name_b,
       dist_m < 100 AS is_collision,
       row_number() OVER (ORDER BY dist_m, mmsi_a, mmsi_b) AS pair_rank
FROM closest_moment AS encounter
JOIN vessel_names AS a ON a.mmsi = mmsi_a
JOIN vessel_names AS b ON b.mmsi = mmsi_b
