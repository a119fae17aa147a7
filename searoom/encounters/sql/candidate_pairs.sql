-- The pairs with pings in touching cells in one minute.
SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, count(*) AS candidates,
       count(DISTINCT a.t_min) AS shared_minutes,
       count(*) FILTER (distance_km(a.lat, a.lon, b.lat, b.lon) * 1000 < 500) AS close_frames,
       min(distance_km(a.lat, a.lon, b.lat, b.lon) * 1000) AS min_dist_m
FROM bucketed_pings AS a JOIN bucketed_pings AS b ON a.t_min = b.t_min AND a.mmsi < b.mmsi
WHERE abs(a.lat_cell - b.lat_cell) <= 1 AND abs(a.lon_cell - b.lon_cell) <= 1
GROUP BY ALL
