-- The pairs with pings under 500 m and at most 30 seconds apart.
WITH reaching AS (
    SELECT *, unnest([t_min - 1, t_min, t_min + 1]) AS reached FROM bucketed_pings
), matches AS (
    SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, count(*) AS match_count,
           count(*) FILTER (a.t_min <> b.t_min) AS cross_minute,
           min(distance_km(a.lat, a.lon, b.lat, b.lon) * 1000) AS min_dist_m,
           min(least(a.ts, b.ts)) AS first_ts, max(greatest(a.ts, b.ts)) AS last_ts
    FROM reaching AS a JOIN bucketed_pings AS b ON a.reached = b.t_min AND a.mmsi < b.mmsi
    WHERE abs(epoch(a.ts) - epoch(b.ts)) <= 30 AND distance_km(a.lat, a.lon, b.lat, b.lon) * 1000 < 500
    GROUP BY ALL
)
SELECT matches.*, close_minutes IS NULL AS is_new
FROM matches LEFT JOIN pair_summary USING (mmsi_a, mmsi_b)
