-- Every ping with the verdict of each screening rule.
SELECT *,
       distance_km(lat, lon, 55.225, 14.245) AS centre_km,
       coalesce(lat BETWEEN 54.0 AND 56.5 AND lon BETWEEN 12.5 AND 16.0, false) AS passes_box,
       mmsi BETWEEN 200000000 AND 799999999 AS passes_ship_mmsi,
       ts >= TIMESTAMP '2021-12-01' AND ts < TIMESTAMP '2022-01-01' AS passes_period,
       is_located AND centre_km <= 92.6 AS passes_radius,
       coalesce(mobile_type = 'Class A', false) AS passes_mobile_type,
       coalesce(nav_status NOT IN ('Moored', 'At anchor', 'Aground'), true) AS passes_nav_status,
       coalesce(sog >= 0.5, false) AS passes_min_speed,
       NOT regexp_matches(lower(coalesce(ship_type, '')),
           'pilot|tug|search and rescue|dredg|tender|anti-pollution|law enforcement')
           AS passes_ship_type,
       NOT regexp_matches(upper(coalesce(vessel_name, '')), 'PILOT|TUG|RESCUE|KBV |SAR ')
           AS passes_vessel_name,
       NOT (passes_ship_type AND passes_vessel_name) AS is_service,
       passes_box AND passes_ship_mmsi AND passes_period AND passes_radius AS is_in_area,
       passes_mobile_type AND passes_nav_status AND passes_min_speed AND NOT is_service AS is_moving
FROM full_pings
