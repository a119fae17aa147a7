-- Per rule, the pings that fail it at all, first and alone.
WITH rules AS (
    SELECT unnest(range(1, 10))::INTEGER AS rule_no,
           unnest(['box', 'ship_mmsi', 'period', 'radius', 'mobile_type', 'nav_status',
                   'min_speed', 'ship_type', 'vessel_name']) AS rule_name
), verdicts AS (
    SELECT mmsi,
           [passes_box, passes_ship_mmsi, passes_period, passes_radius, passes_mobile_type,
            passes_nav_status, passes_min_speed, passes_ship_type, passes_vessel_name] AS passed
    FROM judged_pings
)
SELECT rule_no, rule_name, count(mmsi) AS failed,
       count(*) FILTER (list_position(passed, false) = rule_no) AS failed_first,
       count(*) FILTER (list_sum(passed::INTEGER[]) = 8) AS failed_only,
       count(DISTINCT mmsi) AS vessels
FROM rules LEFT JOIN verdicts ON NOT passed[rule_no]
GROUP BY rule_no, rule_name
