-- The ships within five nautical miles and ten minutes of each incident.
SELECT mmsi_a, mmsi_b, mmsi AS witness_mmsi, count(*) AS pings, min(away_m) AS min_dist_m,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM incident_surroundings
WHERE mmsi BETWEEN 200000000 AND 799999999 AND delay_s <= 600 AND away_m <= 9260
GROUP BY ALL
