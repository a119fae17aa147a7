-- The hours in which an id leaps at least five times and on a quarter of its pings.
SELECT mmsi, date_trunc('hour', ts) AS hour_ts, count(*) AS pings,
       count(*) FILTER (implied_knots > 60 AND step_km > 5) AS leaps,
       avg(step_km) FILTER (implied_knots > 60 AND step_km > 5) AS mean_leap_km,
       count(DISTINCT vessel_name) AS name_variants
FROM track_steps
GROUP BY mmsi, hour_ts
HAVING leaps >= 5 AND leaps * 4 >= pings
