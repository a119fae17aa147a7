-- The verdicts alone.
SELECT mmsi, ts, lat, lon, COLUMNS('^passes_') FROM judged_pings
