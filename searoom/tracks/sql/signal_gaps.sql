-- Silences of more than ten minutes.
WITH seconds AS (SELECT mmsi, ts, max(sog) AS sog FROM full_pings GROUP BY ALL)
SELECT mmsi, lag(ts) OVER by_time AS gap_start, ts AS gap_end,
       date_diff('second', gap_start, ts) AS gap_s,
       lag(sog) OVER by_time AS sog_before, sog AS sog_after
FROM seconds
WINDOW by_time AS (PARTITION BY mmsi ORDER BY ts)
QUALIFY gap_s > 600
