-- uses: placed_centroids
SELECT pin14, name AS zone_class, if(isnan(far), NULL, far) AS max_far
FROM placed_centroids LEFT JOIN zoning_lookup l ON l.zone_class = name
WHERE layer = 'zones' AND distance = 0
QUALIFY row_number() OVER (PARTITION BY pin14 ORDER BY max_far DESC NULLS LAST, name NULLS LAST) = 1
