-- The typed records of the CSV files.
SELECT file_name, f[1] AS ts_text, f[2] AS mobile_type, whole[3]::BIGINT AS mmsi,
       num[4] AS lat, num[5] AS lon, f[6] AS nav_status, num[7] AS rot, num[8] AS sog, num[9] AS cog,
       whole[10] AS heading, f[11] AS imo, f[12] AS callsign, f[13] AS vessel_name,
       f[14] AS ship_type, f[15] AS cargo_type, num[16] AS width_m, num[17] AS length_m,
       f[18] AS fix_device, num[19] AS draught_m, f[20] AS destination, f[21] AS eta_text,
       f[22] AS source_type, num[23] AS size_a, num[24] AS size_b, num[25] AS size_c,
       num[26] AS size_d
FROM split_lines
WHERE malformed IS NULL
