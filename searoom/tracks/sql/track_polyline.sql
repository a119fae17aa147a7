-- One line per vessel and day.
WITH lines AS (
    SELECT mmsi, ts::DATE AS ping_day, count(*) AS points, min(ts) AS start_ts, max(ts) AS end_ts,
           list([lat, lon] ORDER BY ts, lat, lon) AS coordinates
    FROM drop_gps_jumps
    GROUP BY ALL
)
SELECT mmsi, ping_day, points,
       start_ts, coordinates[1][1] AS start_lat, coordinates[1][2] AS start_lon,
       end_ts, coordinates[-1][1] AS end_lat, coordinates[-1][2] AS end_lon, coordinates
FROM lines
