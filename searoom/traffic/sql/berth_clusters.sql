-- The clusters of touching cells in which vessels often lie still.
WITH RECURSIVE stays AS (
    SELECT DISTINCT [floor(lat / 0.01)::INTEGER, floor(lon / 0.01)::INTEGER] AS cell,
           mmsi, date_trunc('minute', ts)
    FROM motion_states
    WHERE is_stationary
), dense AS (
    SELECT cell, count(*) AS vessel_minutes FROM stays GROUP BY cell HAVING count(*) >= 10
), reachable AS (
    SELECT cell, cell AS reached FROM dense
    UNION
    SELECT dense.cell, reached
    FROM dense JOIN reachable
      ON abs(dense.cell[1] - reachable.cell[1]) <= 1 AND abs(dense.cell[2] - reachable.cell[2]) <= 1
), members AS (
    SELECT cell, min(reached) AS lowest FROM reachable GROUP BY cell
), sizes AS (
    SELECT lowest, count(DISTINCT cell) AS cluster_cells, count(DISTINCT mmsi) AS cluster_vessels
    FROM members JOIN stays USING (cell)
    GROUP BY lowest
)
SELECT cell[1] AS lat_cell, cell[2] AS lon_cell, vessel_minutes,
       lowest[1] AS cluster_lat_cell, lowest[2] AS cluster_lon_cell, cluster_cells, cluster_vessels
FROM dense JOIN members USING (cell) JOIN sizes USING (lowest)
