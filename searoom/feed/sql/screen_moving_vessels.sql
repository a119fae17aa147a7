-- The pings of moving commercial ships in the study area and period.
SELECT ts, mmsi, lat, lon, nav_status, sog, mobile_type, vessel_name, ship_type, imo
FROM screened_pings
