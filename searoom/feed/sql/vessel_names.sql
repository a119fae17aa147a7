-- Each screened vessel's most frequent name.
WITH tally AS (
    SELECT mmsi, vessel_name, count(vessel_name) AS name_pings FROM screened_pings GROUP BY ALL
)
SELECT *, count(vessel_name) OVER (PARTITION BY mmsi) AS name_variants
FROM tally
QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY name_pings DESC, vessel_name) = 1
