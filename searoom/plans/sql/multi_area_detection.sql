-- The closest qualifying encounter of each study area.
WITH chained AS (
    SELECT *, lag(lat) OVER track AS prev_lat, lag(lon) OVER track AS prev_lon,
           (epoch(ts) - epoch(lag(ts) OVER track)) / 3600 AS dt_hours
    FROM pings_in_areas
    WHERE passes_ship_mmsi AND passes_period AND is_moving
    WINDOW track AS (PARTITION BY area_id, mmsi ORDER BY ts, lat, lon, sog)
), clean AS (
    SELECT area_id, count(*) AS pings
    FROM chained
    WHERE coalesce(dt_hours, 0) = 0 OR distance_km(prev_lat, prev_lon, lat, lon) / dt_hours / 1.852 <= 60
    GROUP BY area_id
)
SELECT area_id, coalesce(pings, 0) AS clean_pings,
       count(mmsi_a) OVER (PARTITION BY area_id) AS qualifying_pairs,
       mmsi_a, mmsi_b, moment_ts, dist_m, close_minutes
FROM study_areas
LEFT JOIN clean USING (area_id)
LEFT JOIN scenario_pairs ON scenario = 'area ' || area_id AND qualifies
QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY dist_m, mmsi_a, mmsi_b) = 1
