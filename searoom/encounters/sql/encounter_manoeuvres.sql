-- The angle of approach, and both mean speeds before and after each closest moment.
WITH sides AS (
    SELECT mmsi_a, mmsi_b, side,
           avg(sog) FILTER (ts <= moment_ts) AS sog_before,
           avg(sog) FILTER (ts > moment_ts) AS sog_after,
           arg_min({'lat': radians(lat), 'lon': radians(lon)}, seq) FILTER (ts <= moment_ts) AS p,
           arg_max({'lat': radians(lat), 'lon': radians(lon)}, seq) FILTER (ts <= moment_ts) AS q
    FROM encounter_tracks
    GROUP BY ALL
), courses AS (
    SELECT *, CASE WHEN p <> q THEN degrees(atan2(
                  sin(q.lon - p.lon) * cos(q.lat),
                  cos(p.lat) * sin(q.lat) - sin(p.lat) * cos(q.lat) * cos(q.lon - p.lon))) END AS course
    FROM sides
)
SELECT mmsi_a, mmsi_b, 180 - abs(180 - abs(a.course - b.course)) AS angle_deg,
       CASE WHEN angle_deg < 22.5 THEN 'overtaking' WHEN angle_deg > 157.5 THEN 'head_on'
            WHEN angle_deg IS NOT NULL THEN 'crossing' END AS approach,
       a.sog_before AS sog_before_a, a.sog_after AS sog_after_a,
       b.sog_before AS sog_before_b, b.sog_after AS sog_after_b
FROM courses AS a JOIN courses AS b USING (mmsi_a, mmsi_b)
WHERE a.side < b.side
