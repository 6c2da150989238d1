-- uses: nearby_permit_counts
SELECT pin14, nearby_new_construction_count
FROM nearby_permit_counts
WHERE nearby_new_construction_count > 0
