-- Each located ping with every study area that holds it.
SELECT area_id, sea_region, ping.*
FROM judged_pings AS ping
JOIN study_areas
  ON is_located AND distance_km(lat, lon, centre_lat, centre_lon) * 1000 <= radius_nm * 1852
