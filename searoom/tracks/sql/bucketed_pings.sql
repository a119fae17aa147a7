-- The clean pings with their clock minute and fine map cell.
SELECT *, floor(epoch(ts) / 60)::BIGINT AS t_min,
       floor(lat / 0.01)::INTEGER AS lat_cell, floor(lon / 0.01)::INTEGER AS lon_cell
FROM drop_gps_jumps
