-- Each unbroken use of a name.
WITH seconds AS (
    SELECT mmsi, ts, min(vessel_name) AS vessel_name
    FROM full_pings
    WHERE vessel_name IS NOT NULL
    GROUP BY mmsi, ts
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY ts)
              - row_number() OVER (PARTITION BY mmsi, vessel_name ORDER BY ts) AS run
    FROM seconds
)
SELECT mmsi, row_number() OVER by_time AS version_no, vessel_name, min(ts) AS valid_from,
       lead(min(ts)) OVER by_time AS valid_to, count(*) AS seconds_heard
FROM runs
GROUP BY mmsi, vessel_name, run
WINDOW by_time AS (PARTITION BY mmsi ORDER BY min(ts))
