-- The vessels that each day's close approaches connect.
WITH RECURSIVE links AS (
    SELECT DISTINCT ts_a::DATE AS ping_day,
           unnest([mmsi_a, mmsi_b]) AS mmsi, unnest([mmsi_b, mmsi_a]) AS partner
    FROM close_pairs
), reachable AS (
    SELECT ping_day, mmsi, mmsi AS reached FROM links
    UNION
    SELECT links.ping_day, links.mmsi, reached
    FROM links JOIN reachable ON links.ping_day = reachable.ping_day AND partner = reachable.mmsi
    WHERE reached < links.mmsi
), members AS (
    SELECT ping_day, mmsi, min(reached) AS group_mmsi, count(DISTINCT partner) AS partners
    FROM reachable JOIN links USING (ping_day, mmsi)
    GROUP BY ALL
)
SELECT ping_day, mmsi, group_mmsi, count(*) OVER whole AS group_size,
       (sum(partners) OVER whole // 2)::BIGINT AS group_links, partners
FROM members
WINDOW whole AS (PARTITION BY ping_day, group_mmsi)
