-- One clean position per vessel and second, with the next one.
WITH fixes AS (
    SELECT mmsi, epoch(ts)::BIGINT AS fix_s, max({'lat': lat, 'lon': lon, 'sog': sog}) AS fix
    FROM drop_gps_jumps
    GROUP BY ALL
)
SELECT *, lead(fix_s) OVER by_time AS next_s, lead(fix) OVER by_time AS next_fix
FROM fixes
WINDOW by_time AS (PARTITION BY mmsi ORDER BY fix_s)
