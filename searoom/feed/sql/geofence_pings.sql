-- Ships' pings in the study area and period.
SELECT ts, mmsi, lat, lon, nav_status, sog, mobile_type, vessel_name, ship_type, imo, centre_km
FROM judged_pings
WHERE is_in_area
