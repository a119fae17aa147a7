-- All frames of the qualifying pairs, timed from the closest moment.
SELECT frame.*, (epoch(frame.ts_a) + epoch(frame.ts_b)) / 2 - epoch(moment_ts) AS offset_s
FROM close_pairs AS frame JOIN closest_moment USING (mmsi_a, mmsi_b)
