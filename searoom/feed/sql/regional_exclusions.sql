-- Each area's pings that no rule of its region matches.
SELECT area_id, mmsi, ts, lat, lon, sog, vessel_name, ship_type
FROM pings_in_areas AS ping
WHERE NOT EXISTS (
    SELECT 1
    FROM exclusion_rules AS rule
    WHERE (rule.sea_region IS NULL OR rule.sea_region = ping.sea_region)
      AND try(regexp_matches(CASE applies_to WHEN 'vessel_name' THEN ping.vessel_name
                                             WHEN 'ship_type' THEN ping.ship_type END,
                             match_regex, 'i'))
)
