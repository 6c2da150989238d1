-- Each active parcel with the districts and areas around its centroid.
-- uses: parcel_centroids, placements
SELECT * FROM parcel_centroids JOIN placements ON px = centroid_x AND py = centroid_y
