-- Encounters by day and ship types, with subtotals.
WITH types AS (
    SELECT mmsi, coalesce(ship_type, 'UNKNOWN') AS kind
    FROM screened_pings
    GROUP BY mmsi, ship_type
    QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY count(ship_type) DESC, ship_type) = 1
), typed AS (
    SELECT strftime(moment_ts, '%Y-%m-%d') AS moment_day, mmsi_a, mmsi_b, dist_m,
           least(a.kind, b.kind) || '/' || greatest(a.kind, b.kind) AS kinds
    FROM closest_moment JOIN types AS a ON a.mmsi = mmsi_a JOIN types AS b ON b.mmsi = mmsi_b
)
SELECT coalesce(moment_day, 'ALL') AS day_label, coalesce(kinds, 'ALL') AS type_pair,
       count(*) AS encounters, count(*) FILTER (dist_m < 100) AS collisions,
       len(list_distinct(list(mmsi_a) || list(mmsi_b))) AS vessels, median(dist_m) AS median_dist_m
FROM typed
GROUP BY CUBE (moment_day, kinds)
HAVING count(*) > 0
