-- The encounters with their closest moment as text.
SELECT *, replace(strftime(moment_ts, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS moment_text
FROM ranked_encounters
