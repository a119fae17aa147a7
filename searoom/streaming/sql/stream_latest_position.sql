-- Each transmitter's latest located ping.
SELECT mmsi, ts, lat, lon, sog, nav_status, count(*) OVER (PARTITION BY mmsi) AS pings
FROM full_pings
WHERE is_located
QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY ts DESC, lat DESC, lon DESC,
                           sog DESC NULLS LAST, nav_status DESC NULLS LAST) = 1
