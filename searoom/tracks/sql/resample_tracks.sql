-- Positions at whole minutes.
WITH ticks AS (
    SELECT *, unnest(range((ceil(fix_s / 60) * 60)::BIGINT,
                           CASE WHEN next_s - fix_s <= 300 THEN next_s ELSE fix_s + 1 END, 60)) AS tick
    FROM track_fixes
), placed AS (
    SELECT *, (tick - fix_s) / (next_s - fix_s) AS progress FROM ticks
)
SELECT mmsi, make_timestamp(tick * 1000000) AS ts,
       fix.lat + coalesce((next_fix.lat - fix.lat) * progress, 0) AS lat,
       fix.lon + coalesce((next_fix.lon - fix.lon) * progress, 0) AS lon,
       fix.sog + coalesce((next_fix.sog - fix.sog) * progress, 0) AS sog,
       tick <> fix_s AS is_interpolated
FROM placed
