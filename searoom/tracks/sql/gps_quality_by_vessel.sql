-- Jumps per vessel, and their longest unbroken run.
WITH jump_runs AS (
    SELECT mmsi, place - row_number() OVER (PARTITION BY mmsi ORDER BY place) AS run
    FROM track_steps
    WHERE implied_knots > 60
), longest AS (
    SELECT DISTINCT mmsi, max(count(*)) OVER (PARTITION BY mmsi) AS run_length
    FROM jump_runs
    GROUP BY mmsi, run
)
SELECT mmsi, count(*) AS pings, count(*) FILTER (implied_knots > 60) AS jumps,
       jumps / pings AS jump_share,
       max(step_km) FILTER (implied_knots > 60) AS longest_jump_km,
       coalesce(max(run_length), 0) AS longest_run
FROM track_steps LEFT JOIN longest USING (mmsi)
GROUP BY mmsi
