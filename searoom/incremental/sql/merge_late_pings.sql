-- The stored report days once every delivery has been merged.
SELECT ts::DATE AS ping_day, count(*) AS pings, count(*) FILTER (file_day > ts::DATE) AS late_pings,
       count(DISTINCT mmsi) AS vessels, count(DISTINCT file_day) AS deliveries,
       max(file_day) AS last_file_day
FROM full_pings
GROUP BY ALL
