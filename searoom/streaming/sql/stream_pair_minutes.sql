-- The pair minutes of the timely screened pings, jumps included.
WITH moving AS (SELECT * FROM timely_pings WHERE is_in_area AND is_moving)
SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.t_min, count(*) AS frames,
       min(distance_km(a.lat, a.lon, b.lat, b.lon) * 1000) AS min_dist_m,
       avg(a.sog) AS mean_sog_a, avg(b.sog) AS mean_sog_b
FROM moving AS a JOIN moving AS b ON a.t_min = b.t_min AND a.mmsi < b.mmsi
WHERE distance_km(a.lat, a.lon, b.lat, b.lon) * 1000 < 500
GROUP BY ALL
