-- The rows and vessels of each stage.
WITH stages AS (
    SELECT unnest(range(1, 10))::INTEGER AS stage_no,
           unnest(['messages', 'pings', 'area_pings', 'screened_pings', 'clean_pings',
                   'close_frames', 'pair_minutes', 'pairs', 'qualifying_pairs']) AS stage
), members AS (
    SELECT 1 AS stage_no, [mmsi] AS ids FROM ais_messages
    UNION ALL SELECT 2, [mmsi] FROM full_pings
    UNION ALL SELECT 3, [mmsi] FROM geofence_pings
    UNION ALL SELECT 4, [mmsi] FROM screened_pings
    UNION ALL SELECT 5, [mmsi] FROM drop_gps_jumps
    UNION ALL SELECT 6, [mmsi_a, mmsi_b] FROM close_pairs
    UNION ALL SELECT 7, [mmsi_a, mmsi_b] FROM pair_minutes
    UNION ALL SELECT 8, [mmsi_a, mmsi_b] FROM pair_summary
    UNION ALL SELECT 9, [mmsi_a, mmsi_b] FROM pair_summary WHERE qualifies
)
SELECT stage_no, stage, count(ids) AS row_count,
       coalesce(len(list_distinct(flatten(list(ids)))), 0) AS vessels
FROM stages LEFT JOIN members USING (stage_no)
GROUP BY ALL
