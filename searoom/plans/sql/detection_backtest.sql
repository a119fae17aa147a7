-- Each review with the first stage of the detection that loses its meeting.
WITH cases AS (
    SELECT review_id, verdict, least(mmsi_1, mmsi_2) AS mmsi_a, greatest(mmsi_1, mmsi_2) AS mmsi_b,
           make_timestamp(epoch_us(event_ts) - 600000000) AS from_ts,
           make_timestamp(epoch_us(event_ts) + 600000000) AS to_ts
    FROM encounter_reviews
), staged AS (
    SELECT mmsi, ts, 1 AS stage FROM normalize_pings
    UNION ALL SELECT mmsi, ts, 2 FROM geofence_pings
    UNION ALL SELECT mmsi, ts, 3 FROM screen_moving_vessels
    UNION ALL SELECT mmsi, ts, 4 FROM drop_gps_jumps
), traced AS (
    SELECT cases.*,
           least((SELECT count(DISTINCT stage) FROM staged WHERE mmsi = mmsi_a AND ts BETWEEN from_ts AND to_ts),
                 (SELECT count(DISTINCT stage) FROM staged WHERE mmsi = mmsi_b AND ts BETWEEN from_ts AND to_ts))
               AS stages,
           EXISTS (SELECT 1 FROM close_pairs AS frame
                   WHERE frame.mmsi_a = cases.mmsi_a AND frame.mmsi_b = cases.mmsi_b
                     AND ts_a BETWEEN from_ts AND to_ts AND ts_b BETWEEN from_ts AND to_ts) AS was_close
    FROM cases
)
SELECT review_id, verdict, mmsi_a, mmsi_b,
       CASE WHEN stages < 4 THEN ['unheard', 'outside_study', 'screened_out', 'gps_jumps'][stages + 1]
            WHEN NOT was_close THEN 'not_close'
            WHEN pair.close_minutes < 2 THEN 'fleeting'
            WHEN pair.close_minutes > 30 THEN 'lying_together'
            WHEN NOT qualifies THEN 'slow'
            WHEN moment_ts NOT BETWEEN from_ts AND to_ts THEN 'other_moment'
            ELSE 'detected' END AS outcome,
       CASE WHEN outcome = 'detected' THEN ranked.pair_rank END AS pair_rank,
       CASE WHEN outcome = 'detected' THEN ranked.dist_m END AS dist_m
FROM traced
LEFT JOIN pair_summary AS pair USING (mmsi_a, mmsi_b)
LEFT JOIN ranked_encounters AS ranked USING (mmsi_a, mmsi_b)
