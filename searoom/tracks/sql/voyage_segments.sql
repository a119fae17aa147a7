-- One row per voyage.
SELECT mmsi, voyage_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS pings,
       sum(step_km) AS distance_km, avg(sog) AS mean_sog, max(sog) AS max_sog
FROM voyage_pings
GROUP BY ALL
