-- The qualifying pairs under each combination of thresholds.
WITH distances AS (SELECT unnest([100, 250, 500, 1000]) AS close_m
), settings AS (
    SELECT *
    FROM distances, unnest([2, 3, 5]) AS a(min_minutes), unnest([15, 30, 60]) AS b(max_minutes),
         unnest([1, 2]) AS c(min_knots)
), frames AS (
    SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.t_min, a.sog AS sog_a, b.sog AS sog_b,
           distance_km(a.lat, a.lon, b.lat, b.lon) * 1000 AS dist_m
    FROM bucketed_pings AS a JOIN bucketed_pings AS b ON a.t_min = b.t_min AND a.mmsi < b.mmsi
), minutes AS (
    SELECT close_m AS limit_m, mmsi_a, mmsi_b, t_min,
           min(dist_m) AS dist_m, avg(sog_a) AS sog_a, avg(sog_b) AS sog_b
    FROM frames JOIN distances ON dist_m < close_m
    GROUP BY ALL
), summaries AS (
    SELECT limit_m, mmsi_a, mmsi_b, min(dist_m) AS min_dist_m, count(*) AS close_minutes,
           round(least(avg(sog_a), avg(sog_b)), 9) AS slower_knots
    FROM minutes
    GROUP BY ALL
)
SELECT settings.*, count(mmsi_a) OVER (PARTITION BY settings) AS qualifying_pairs,
       mmsi_a, mmsi_b, min_dist_m
FROM settings LEFT JOIN summaries
  ON limit_m = close_m AND close_minutes BETWEEN min_minutes AND max_minutes
 AND slower_knots >= min_knots
QUALIFY row_number() OVER (PARTITION BY settings ORDER BY min_dist_m, mmsi_a, mmsi_b) = 1
