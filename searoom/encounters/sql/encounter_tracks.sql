-- Both vessels' clean pings within ten minutes of each closest moment, numbered in track order.
SELECT mmsi_a, mmsi_b, moment_ts, side, mmsi, ts, lat, lon, sog,
       row_number() OVER (PARTITION BY mmsi_a, mmsi_b, mmsi ORDER BY ts, lat, lon, sog) AS seq
FROM encounter_sides JOIN drop_gps_jumps USING (mmsi)
WHERE abs(epoch(ts) - epoch(moment_ts)) <= 600
