-- The ten columns of a ping.
SELECT ts, mmsi, lat, lon, nav_status, sog, mobile_type, vessel_name, ship_type, imo FROM full_pings
