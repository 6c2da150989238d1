-- uses: nearby_permit_counts
SELECT pin14, nearby_demo_count_2yr
FROM nearby_permit_counts
WHERE nearby_demo_count_2yr > 0
