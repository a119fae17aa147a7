-- The seven-line report on each encounter. Numbers go through text to be rounded as written.
SELECT mmsi_a, mmsi_b, pair_rank, name_a, name_b, moment_ts, dist_m,
       concat_ws(chr(10),
           'Vessel A: ' || name_a || ' (MMSI ' || mmsi_a || ')',
           'Vessel B: ' || name_b || ' (MMSI ' || mmsi_b || ')',
           'Collision time (UTC): ' || moment_text,
           'Position A: (' || lat_a::TEXT::DECIMAL(9, 6) || ', ' || lon_a::TEXT::DECIMAL(9, 6) || ')',
           'Position B: (' || lat_b::TEXT::DECIMAL(9, 6) || ', ' || lon_b::TEXT::DECIMAL(9, 6) || ')',
           'Minimum distance: ' || dist_m::TEXT::DECIMAL(9, 1) || ' m',
           'Close-approach duration: ' || close_minutes || ' minutes') AS report_text
FROM moment_texts
