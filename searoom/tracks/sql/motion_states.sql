-- The area's pings that tell whether their vessel lies still.
SELECT mmsi, ts, lat, lon, NOT passes_nav_status OR sog < 0.5 AS is_stationary
FROM judged_pings
WHERE is_in_area AND is_stationary IS NOT NULL
