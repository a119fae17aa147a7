-- The pings within the speed ceiling of their own ship type.
WITH ceilings AS (
    SELECT ship_type, max(max_knots) AS listed FROM speed_limits WHERE isfinite(max_knots) GROUP BY 1
)
SELECT mmsi, ts, lat, lon, sog, ship_type, implied_knots, coalesce(listed, 60) AS ceiling_knots
FROM track_steps LEFT JOIN ceilings USING (ship_type)
WHERE implied_knots <= ceiling_knots
