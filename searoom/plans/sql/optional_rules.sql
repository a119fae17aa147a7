-- The rules that can be left out, one at a time.
SELECT unnest(['none', 'ship_mmsi', 'period', 'radius', 'mobile_type', 'nav_status', 'min_speed',
               'ship_type', 'vessel_name', 'gps_jumps', 'min_minutes', 'max_minutes', 'mean_speed'])
       AS left_out
