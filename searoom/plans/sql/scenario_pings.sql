-- The pings that each detection under other rules starts from.
WITH choices AS (
    SELECT mmsi, ts, lat, lon, sog,
           passes_box AND passes_period AND passes_radius AS is_here,
           is_here AND passes_nav_status AND passes_min_speed AND passes_ship_type
               AND mobile_type NOT IN ('Base Station', 'AtoN', 'Search and Rescue Transponder')
               AS is_basic,
           concat_ws(' ', if(passes_box AND sog IS NOT NULL, NULL, 'always'),
               if(passes_ship_mmsi, NULL, 'ship_mmsi'), if(passes_period, NULL, 'period'),
               if(passes_radius, NULL, 'radius'), if(passes_mobile_type, NULL, 'mobile_type'),
               if(passes_nav_status, NULL, 'nav_status'), if(passes_min_speed, NULL, 'min_speed'),
               if(passes_ship_type, NULL, 'ship_type'), if(passes_vessel_name, NULL, 'vessel_name'))
               AS failures,
           [if(is_located AND passes_ship_mmsi AND is_moving, 'worldwide', NULL),
            if(is_here AND passes_min_speed, 'all craft', NULL),
            if(is_basic, 'refinement 0', NULL),
            if(is_basic, 'refinement 1', NULL),
            if(is_basic AND passes_ship_mmsi, 'refinement 2', NULL),
            if(is_basic AND passes_ship_mmsi AND passes_vessel_name, 'refinement 3', NULL),
            if(is_in_area AND is_moving, 'refinement 4', NULL)] AS scenarios
    FROM judged_pings
)
SELECT unnest(list_distinct(scenarios)) AS scenario, mmsi, ts, lat, lon, sog FROM choices
UNION ALL
SELECT 'without ' || left_out, mmsi, ts, lat, lon, sog
FROM choices JOIN optional_rules ON failures IN ('', left_out)
UNION ALL
SELECT 'area ' || area_id, mmsi, ts, lat, lon, sog
FROM pings_in_areas
WHERE passes_ship_mmsi AND passes_period AND is_moving
