-- The silences of more than ten minutes that begin while a ship is under way in the area.
WITH seconds AS (
    SELECT mmsi, ts AS last_ts,
           max({'lat': lat, 'lon': lon, 'sog': sog}) FILTER (is_in_area AND is_moving AND sog >= 2)
               AS under_way,
           lead(ts) OVER (PARTITION BY mmsi ORDER BY ts) AS resumed_ts,
           max(ts) OVER () AS feed_end
    FROM timely_pings
    GROUP BY mmsi, ts
)
SELECT mmsi, last_ts, resumed_ts, under_way.*
FROM seconds
WHERE under_way IS NOT NULL AND epoch(coalesce(resumed_ts, feed_end)) - epoch(last_ts) > 600
