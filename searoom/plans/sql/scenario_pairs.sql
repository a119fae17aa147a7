-- The pair summary of each scenario, with the pair's closest frame.
WITH chained AS (
    SELECT *, lag(lat) OVER track AS prev_lat, lag(lon) OVER track AS prev_lon,
           (epoch(ts) - epoch(lag(ts) OVER track)) / 3600 AS dt_hours
    FROM scenario_pings
    WINDOW track AS (PARTITION BY scenario, mmsi ORDER BY ts, lat, lon, sog)
), clean AS (
    SELECT *, date_trunc('minute', ts) AS clock_minute
    FROM chained
    WHERE scenario = 'without gps_jumps' OR coalesce(dt_hours, 0) = 0
       OR distance_km(prev_lat, prev_lon, lat, lon) / dt_hours / 1.852 <= 60
), frames AS (
    SELECT scenario, clock_minute, a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.sog AS sog_a, b.sog AS sog_b,
           {'dist_m': distance_km(a.lat, a.lon, b.lat, b.lon) * 1000, 'ts_a': a.ts, 'ts_b': b.ts,
            'lat_a': a.lat, 'lon_a': a.lon, 'lat_b': b.lat, 'lon_b': b.lon} AS frame
    FROM clean AS a JOIN clean AS b USING (scenario, clock_minute)
    WHERE a.mmsi < b.mmsi
), minutes AS (
    SELECT scenario, mmsi_a, mmsi_b, clock_minute,
           min(frame) AS frame, avg(sog_a) AS sog_a, avg(sog_b) AS sog_b
    FROM frames
    WHERE frames.frame.dist_m < 500
    GROUP BY ALL
), summaries AS (
    SELECT scenario, mmsi_a, mmsi_b, min(frame) AS closest, count(*) AS close_minutes,
           round(least(avg(sog_a), avg(sog_b)), 9) AS slower_knots
    FROM minutes
    GROUP BY ALL
)
SELECT * EXCLUDE (closest), closest.*,
       make_timestamp((epoch_us(closest.ts_a) + epoch_us(closest.ts_b)) // 2) AS moment_ts,
       close_minutes BETWEEN 2 AND 30 AND slower_knots >= 2 AS qualifies
FROM summaries
