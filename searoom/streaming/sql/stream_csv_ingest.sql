-- The pings of all CSV files.
SELECT file_name, ts, whole[3]::BIGINT AS mmsi, num[4] AS lat, num[5] AS lon, f[6] AS nav_status,
       num[8] AS sog, f[2] AS mobile_type, f[13] AS vessel_name, f[14] AS ship_type, f[11] AS imo
FROM split_lines
WHERE malformed IS NULL AND ts IS NOT NULL AND f[3] IS NOT NULL
