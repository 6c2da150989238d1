-- uses: listed_permits, placed_centroids, parcel_community_area
SELECT pin14, community_area, nearby_demo_count_2yr
FROM parcel_community_area
JOIN (
    SELECT name AS community_area, count(DISTINCT pin14) AS nearby_demo_count_2yr
    FROM listed_permits JOIN placed_centroids USING (pin14)
    WHERE layer = 'areas' AND strictly_inside
      AND year(issue_date) IN (2022, 2023) AND _permit_type = 'PERMIT - WRECKING/DEMOLITION'
    GROUP BY name
) USING (community_area)
