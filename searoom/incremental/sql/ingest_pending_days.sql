-- The stored deliveries of December after the default schedule.
SELECT file_day,
       CASE WHEN count(ts) = 0 THEN NULL WHEN day(file_day) = 13 THEN 1
            WHEN day(file_day) BETWEEN 10 AND 15 THEN 2 ELSE 3 END AS loaded_by_run,
       count(ts) AS pings, count(DISTINCT mmsi) AS vessels, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DATE '2021-12-01' + unnest(range(31))::INTEGER AS file_day)
LEFT JOIN full_pings USING (file_day)
GROUP BY file_day
