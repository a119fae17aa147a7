-- Each vessel's nearest neighbour per minute.
WITH places AS (
    SELECT * FROM bucketed_pings
    QUALIFY row_number() OVER (PARTITION BY mmsi, t_min ORDER BY ts DESC, lat DESC, lon DESC) = 1
)
SELECT a.mmsi, a.t_min, b.mmsi AS nearest_mmsi,
       distance_km(a.lat, a.lon, b.lat, b.lon) * 1000 AS dist_m
FROM places AS a LEFT JOIN places AS b ON a.t_min = b.t_min AND a.mmsi <> b.mmsi
QUALIFY row_number() OVER (PARTITION BY a.mmsi, a.t_min ORDER BY dist_m, b.mmsi) = 1
