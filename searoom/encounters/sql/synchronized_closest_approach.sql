-- The least distance at one and the same second within ten minutes of each closest moment.
WITH seconds AS (
    SELECT mmsi_a, mmsi_b, mmsi,
           unnest(generate_series(ceil(epoch(moment_ts) - 600)::BIGINT,
                                  floor(epoch(moment_ts) + 600)::BIGINT)) AS tick
    FROM encounter_sides
), positions AS (
    SELECT seconds.*, (tick - fix_s) / (next_s - fix_s) AS progress,
           fix.lat + coalesce((next_fix.lat - fix.lat) * progress, 0) AS lat,
           fix.lon + coalesce((next_fix.lon - fix.lon) * progress, 0) AS lon
    FROM seconds ASOF JOIN track_fixes ON seconds.mmsi = track_fixes.mmsi AND tick >= fix_s
    WHERE tick = fix_s OR next_s - fix_s <= 300
), distances AS (
    SELECT mmsi_a, mmsi_b, tick, distance_km(a.lat, a.lon, b.lat, b.lon) * 1000 AS apart_m,
           min(apart_m) OVER (PARTITION BY mmsi_a, mmsi_b) AS least_m
    FROM positions AS a JOIN positions AS b USING (mmsi_a, mmsi_b, tick)
    WHERE a.mmsi < b.mmsi
)
SELECT mmsi_a, mmsi_b, dist_m AS ping_dist_m, count(tick) AS seconds_compared,
       min(apart_m) AS sync_dist_m,
       make_timestamp(min(tick) FILTER (apart_m <= least_m + 0.001) * 1000000) AS sync_ts
FROM closest_moment LEFT JOIN distances USING (mmsi_a, mmsi_b)
GROUP BY ALL
