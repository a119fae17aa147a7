-- The closest frame of each qualifying pair.
SELECT mmsi_a, mmsi_b, make_timestamp((epoch_us(ts_a) + epoch_us(ts_b)) // 2) AS moment_ts,
       ts_a, ts_b, abs(date_diff('second', ts_a, ts_b)) AS gap_s, lat_a, lon_a, lat_b, lon_b,
       (lat_a + lat_b) / 2 AS mid_lat, (lon_a + lon_b) / 2 AS mid_lon, dist_m, close_minutes
FROM close_pairs JOIN pair_summary USING (mmsi_a, mmsi_b)
WHERE qualifies
QUALIFY row_number() OVER (PARTITION BY mmsi_a, mmsi_b
                           ORDER BY dist_m, ts_a, ts_b, lat_a, lon_a, lat_b, lon_b) = 1
