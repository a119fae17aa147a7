-- The service craft and aircraft within a nautical mile of each incident afterwards.
WITH responses AS (
    SELECT *, mmsi BETWEEN 111000000 AND 111999999 AS is_aircraft
    FROM incident_surroundings
    WHERE (is_service OR is_aircraft) AND delay_s > 0 AND away_m <= 1852
)
SELECT mmsi_a, mmsi_b, count(DISTINCT mmsi) AS responders,
       count(DISTINCT mmsi) FILTER (is_aircraft) AS aircraft,
       first(mmsi ORDER BY delay_s, mmsi) AS first_mmsi, min(delay_s) AS delay_s
FROM closest_moment LEFT JOIN responses USING (mmsi_a, mmsi_b)
WHERE dist_m < 100
GROUP BY ALL
