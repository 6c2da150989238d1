-- uses: nearby_permit_counts
SELECT * FROM nearby_permit_counts
