-- Encounters and vessel minutes per coarse cell.
WITH traffic AS (
    SELECT floor(lat / 0.1)::INTEGER AS lat_cell, floor(lon / 0.1)::INTEGER AS lon_cell,
           count(DISTINCT (mmsi, date_trunc('minute', ts))) AS sailed
    FROM drop_gps_jumps
    GROUP BY ALL
), meetings AS (
    SELECT floor(mid_lat / 0.1)::INTEGER AS lat_cell, floor(mid_lon / 0.1)::INTEGER AS lon_cell, dist_m
    FROM closest_moment
)
SELECT lat_cell, lon_cell, coalesce(max(sailed), 0) AS vessel_minutes, count(dist_m) AS encounters,
       count(*) FILTER (dist_m < 100) AS collisions, min(dist_m) AS min_dist_m,
       1000 * encounters / max(sailed) AS per_1000_minutes
FROM traffic FULL JOIN meetings USING (lat_cell, lon_cell)
GROUP BY lat_cell, lon_cell
