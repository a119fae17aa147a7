-- The messages with an id and a time, with all their fields.
SELECT * REPLACE (CASE WHEN isfinite(lat) THEN lat END AS lat,
                  CASE WHEN isfinite(lon) THEN lon END AS lon,
                  CASE WHEN isfinite(sog) THEN sog END AS sog),
       coalesce(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false) AS is_located
FROM timed_messages
WHERE mmsi IS NOT NULL AND ts IS NOT NULL
