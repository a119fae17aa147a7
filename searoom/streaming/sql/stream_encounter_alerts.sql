-- The qualifying episodes under 100 m among the timely clean pings.
WITH minutes AS (
    SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, date_trunc('minute', a.ts) AS minute_ts,
           min(distance_km(a.lat, a.lon, b.lat, b.lon) * 1000) AS dist_m,
           avg(a.sog) AS sog_a, avg(b.sog) AS sog_b
    FROM stream_gps_jump_filter AS a JOIN stream_gps_jump_filter AS b
      ON date_trunc('minute', a.ts) = date_trunc('minute', b.ts) AND a.mmsi < b.mmsi
    WHERE distance_km(a.lat, a.lon, b.lat, b.lon) * 1000 < 500
    GROUP BY ALL
), runs AS (
    SELECT *, epoch(minute_ts) / 60
              - row_number() OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY minute_ts) AS run
    FROM minutes
)
SELECT mmsi_a, mmsi_b, min(minute_ts) AS start_ts, max(minute_ts) + INTERVAL 1 MINUTE AS end_ts,
       count(*) AS close_minutes, min(dist_m) AS min_dist_m,
       avg(sog_a) AS mean_sog_a, avg(sog_b) AS mean_sog_b
FROM runs
GROUP BY mmsi_a, mmsi_b, run
HAVING close_minutes BETWEEN 2 AND 30 AND round(least(mean_sog_a, mean_sog_b), 9) >= 2
   AND min_dist_m < 100
