-- The clean pings.
SELECT mmsi, ts, lat, lon, sog FROM track_steps WHERE implied_knots <= 60
