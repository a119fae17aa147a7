-- Per vessel: its minutes under way and close to others, and its partners.
WITH activity AS (
    SELECT mmsi, count(DISTINCT t_min) AS active_minutes FROM bucketed_pings GROUP BY ALL
), closeness AS (
    SELECT mmsi, count(DISTINCT t_min) AS minutes_close
    FROM (SELECT unnest([mmsi_a, mmsi_b]) AS mmsi, t_min FROM pair_minutes)
    GROUP BY ALL
), pairings AS (
    SELECT unnest([mmsi_a, mmsi_b]) AS mmsi, unnest([mmsi_b, mmsi_a]) AS partner, min_dist_m, qualifies
    FROM pair_summary
)
SELECT mmsi, coalesce(vessel_name, 'UNKNOWN') AS vessel_name, active_minutes,
       coalesce(minutes_close, 0) AS close_minutes,
       count(partner) AS partners, count(*) FILTER (qualifies) AS qualifying_partners,
       first(partner ORDER BY min_dist_m, partner) FILTER (qualifies) AS closest_mmsi,
       min(min_dist_m) FILTER (qualifies) AS min_dist_m
FROM activity
JOIN vessel_names USING (mmsi)
LEFT JOIN closeness USING (mmsi)
LEFT JOIN pairings USING (mmsi)
GROUP BY ALL
