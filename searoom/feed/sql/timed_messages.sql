-- Every message with the time that its text names, or null.
SELECT *,
       CASE WHEN regexp_full_match(ts_text, '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                 AND NOT contains(ts_text, '/0000')
            THEN try_strptime(ts_text, '%d/%m/%Y %H:%M:%S') END AS ts
FROM ais_messages
