-- The rejected lines with the first reason that applies.
SELECT file_name, line_no,
       CASE WHEN malformed IS NOT NULL THEN 'malformed_' || malformed
            WHEN ts IS NULL THEN 'bad_timestamp' WHEN f[3] IS NULL THEN 'missing_mmsi' END AS reason,
       line_text
FROM split_lines
WHERE reason IS NOT NULL
