-- Standstills of more than half an hour.
WITH seconds AS (
    SELECT mmsi, ts, bool_and(is_stationary) AS is_still FROM motion_states GROUP BY ALL
), chained AS (
    SELECT *, epoch(ts) - epoch(lag(ts) OVER (PARTITION BY mmsi ORDER BY ts)) AS gap_s FROM seconds
), runs AS (
    SELECT *, count(*) FILTER (NOT is_still OR gap_s > 1800)
              OVER (PARTITION BY mmsi ORDER BY ts) AS run
    FROM chained
)
SELECT mmsi, min(ts) AS start_ts, max(ts) AS end_ts,
       date_diff('second', start_ts, end_ts) AS duration_s,
       count(*) AS pings, avg(lat) AS mean_lat, avg(lon) AS mean_lon
FROM runs JOIN motion_states USING (mmsi, ts)
WHERE is_still
GROUP BY mmsi, run
HAVING duration_s > 1800
