-- Every two clean pings of different vessels under 500 m apart in one clock minute.
SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.t_min, a.ts AS ts_a, b.ts AS ts_b,
       a.lat AS lat_a, a.lon AS lon_a, b.lat AS lat_b, b.lon AS lon_b,
       a.sog AS sog_a, b.sog AS sog_b, distance_km(a.lat, a.lon, b.lat, b.lon) * 1000 AS dist_m
FROM bucketed_pings AS a JOIN bucketed_pings AS b ON a.t_min = b.t_min AND a.mmsi < b.mmsi
WHERE dist_m < 500
