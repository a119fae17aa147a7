-- Defects, repeats and vessels per delivery.
SELECT file_day, count(*) AS messages,
       count(*) - count(ts) AS bad_times,
       count(*) - count(mmsi) AS missing_mmsi,
       count(*) FILTER (mmsi NOT BETWEEN 200000000 AND 799999999) AS non_ship,
       count(*) - count(*) FILTER (lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)
           AS bad_positions,
       count(*) - count(vessel_name) AS missing_names,
       count(*) FILTER (ts::DATE < file_day) AS late_messages,
       count(*) - count(DISTINCT message) AS repeats,
       count(DISTINCT mmsi) AS vessels
FROM timed_messages AS message
GROUP BY file_day
