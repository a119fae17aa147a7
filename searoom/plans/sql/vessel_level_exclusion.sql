-- The qualifying pairs, ranked with and without those that include a service craft.
WITH traits AS (SELECT mmsi, bool_or(is_service) AS is_service FROM judged_pings GROUP BY mmsi)
SELECT mmsi_a, mmsi_b, min_dist_m, a.is_service AS service_a, b.is_service AS service_b,
       row_number() OVER by_distance AS pair_rank,
       CASE WHEN NOT (service_a OR service_b)
            THEN count(*) FILTER (NOT (service_a OR service_b)) OVER by_distance END AS strict_rank
FROM pair_summary JOIN traits AS a ON a.mmsi = mmsi_a JOIN traits AS b ON b.mmsi = mmsi_b
WHERE qualifies
WINDOW by_distance AS (ORDER BY min_dist_m, mmsi_a, mmsi_b)
