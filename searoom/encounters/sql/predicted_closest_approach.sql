-- The minutes in which two ships would pass within 100 m in the next ten minutes.
WITH states AS (
    SELECT mmsi, epoch(ts) AS t, floor(t / 60)::BIGINT AS t_min, lat, lon,
           sog * 1852 / 3600 * sin(radians(cog)) AS east, sog * 1852 / 3600 * cos(radians(cog)) AS north
    FROM screened_pings
    WHERE cog >= 0 AND cog < 360 AND sog <= 60
    QUALIFY row_number() OVER (PARTITION BY mmsi, t_min
                               ORDER BY ts DESC, lat DESC, lon DESC, sog DESC, cog DESC) = 1
), motions AS (
    SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.t_min, greatest(a.t, b.t) AS later,
           distance_km(a.lat, a.lon, b.lat, b.lon) * 1000 AS dist_m,
           (b.lon - a.lon) * 111195.08 * cos(radians((a.lat + b.lat) / 2))
               + b.east * (later - b.t) - a.east * (later - a.t) AS x,
           (b.lat - a.lat) * 111195.08 + b.north * (later - b.t) - a.north * (later - a.t) AS y,
           b.east - a.east AS vx, b.north - a.north AS vy,
           -(x * vx + y * vy) / (vx * vx + vy * vy) AS tcpa_s
    FROM states AS a JOIN states AS b ON a.t_min = b.t_min AND a.mmsi < b.mmsi
    WHERE dist_m < 3704 AND sqrt(vx * vx + vy * vy) >= 0.1
)
SELECT mmsi_a, mmsi_b, t_min, dist_m,
       sqrt(pow(x + vx * tcpa_s, 2) + pow(y + vy * tcpa_s, 2)) AS cpa_m, tcpa_s
FROM motions
WHERE tcpa_s BETWEEN 1 AND 600 AND cpa_m < 100
