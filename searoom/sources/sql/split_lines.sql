-- The data lines of the CSV files with their fields, and the first essential field that is malformed.
WITH split AS (
    SELECT *, list_transform(regexp_extract_all(',' || line_text, ',("[^"]*"|[^,]*)', 1),
                             lambda field: nullif(trim(field, '"'), '')) AS f
    FROM ais_csv_lines
    WHERE line_no > 1 AND trim(line_text, ' ') <> ''
), typed AS (
    SELECT *,
           list_transform(f, lambda field: try_cast(regexp_extract(field, '^[+-]?\d+$') AS INTEGER))
               AS whole,
           list_transform(f, lambda field: try_cast(regexp_extract(field, '^[\d.eE+-]+$') AS DOUBLE))
               AS num
    FROM split
)
SELECT *,
       CASE WHEN f[3] IS NOT NULL AND whole[3] IS NULL THEN 'mmsi'
            WHEN f[4] IS NOT NULL AND num[4] IS NULL THEN 'lat'
            WHEN f[5] IS NOT NULL AND num[5] IS NULL THEN 'lon'
            WHEN f[8] IS NOT NULL AND num[8] IS NULL THEN 'sog' END AS malformed,
       CASE WHEN regexp_full_match(f[1], '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_strptime(f[1], '%d/%m/%Y %H:%M:%S') END AS ts
FROM typed
