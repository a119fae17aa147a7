-- The pings delivered on the day of their report or on the next.
SELECT *, floor(epoch(ts) / 60)::BIGINT AS t_min
FROM judged_pings
WHERE file_day - ts::DATE IN (0, 1)
