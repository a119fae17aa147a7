-- The traffic of each cell, with its earliest busiest minute.
WITH peaks AS (
    SELECT lat_cell, lon_cell, count(DISTINCT mmsi) AS peak_vessels,
           make_timestamp(t_min * 60000000) AS peak_ts
    FROM bucketed_pings
    GROUP BY lat_cell, lon_cell, t_min
    QUALIFY row_number() OVER (PARTITION BY lat_cell, lon_cell ORDER BY peak_vessels DESC, t_min) = 1
)
SELECT lat_cell, lon_cell, count(*) AS pings, count(DISTINCT mmsi) AS vessels,
       count(DISTINCT (mmsi, t_min)) AS vessel_minutes, avg(sog) AS mean_sog, peak_vessels, peak_ts
FROM bucketed_pings JOIN peaks USING (lat_cell, lon_cell)
GROUP BY ALL
