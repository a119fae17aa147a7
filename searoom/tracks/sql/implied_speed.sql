-- The time, distance and speed of the step to each screened ping.
SELECT mmsi, ts, lat, lon, sog, prev_ts, prev_lat, prev_lon, dt_hours, step_km, implied_knots
FROM track_steps
