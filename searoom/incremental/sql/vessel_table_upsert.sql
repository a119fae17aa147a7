-- The vessel table once every delivery has been loaded.
WITH declarations AS (
    SELECT mmsi, unnest(['name', 'type', 'imo']) AS field,
           unnest([vessel_name, ship_type, imo]) AS declared
    FROM full_pings
), usual AS (
    SELECT mmsi, field, declared
    FROM declarations
    GROUP BY mmsi, field, declared
    QUALIFY row_number() OVER (PARTITION BY mmsi, field ORDER BY count(declared) DESC, declared) = 1
), sightings AS (
    SELECT mmsi, count(*) AS pings, min(ts) AS first_ts, max(ts) AS last_ts FROM full_pings GROUP BY 1
)
SELECT mmsi, min(declared) FILTER (field = 'name') AS vessel_name,
       min(declared) FILTER (field = 'type') AS ship_type,
       min(declared) FILTER (field = 'imo') AS imo, pings, first_ts, last_ts
FROM usual JOIN sightings USING (mmsi)
GROUP BY ALL
