-- Pings and vessels per cell and minute, and in the nine cells around it.
WITH buckets AS (
    SELECT t_min, lat_cell, lon_cell, count(*) AS pings, count(DISTINCT mmsi) AS vessels
    FROM bucketed_pings
    GROUP BY ALL
)
SELECT bucket.*, count(*) AS nearby_pings, count(DISTINCT mmsi) AS nearby_vessels
FROM buckets AS bucket JOIN bucketed_pings AS ping ON bucket.t_min = ping.t_min
WHERE abs(bucket.lat_cell - ping.lat_cell) <= 1 AND abs(bucket.lon_cell - ping.lon_cell) <= 1
GROUP BY ALL
