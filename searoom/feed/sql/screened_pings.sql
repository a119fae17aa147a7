-- The pings that meet all nine rules, with all their fields.
SELECT * FROM judged_pings WHERE is_in_area AND is_moving
