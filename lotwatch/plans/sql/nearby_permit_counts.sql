-- Both radius counts, for the active parcels that have either.
-- uses: placed_permits
SELECT
    name AS pin14,
    count(DISTINCT permit_) FILTER (_permit_type = 'PERMIT - WRECKING/DEMOLITION')
        AS nearby_demo_count_2yr,
    count(DISTINCT permit_) FILTER (_permit_type = 'PERMIT - NEW CONSTRUCTION')
        AS nearby_new_construction_count
FROM placed_permits
WHERE layer = 'roll' AND distance <= 1640 AND year(issue_date) IN (2022, 2023)
GROUP BY name
HAVING nearby_demo_count_2yr + nearby_new_construction_count > 0
