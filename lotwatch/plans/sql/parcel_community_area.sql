-- uses: placed_centroids
SELECT pin14, min(name) AS community_area
FROM placed_centroids
WHERE layer = 'areas' AND strictly_inside
GROUP BY pin14
