-- The clean pings within each request's window.
SELECT request_id, mmsi, ts, lat, lon, sog, (epoch_us(ts) - epoch_us(centre_ts)) / 1e6 AS offset_s
FROM track_requests JOIN drop_gps_jumps USING (mmsi)
WHERE abs(offset_s) <= coalesce(window_minutes, 10)::BIGINT * 60
