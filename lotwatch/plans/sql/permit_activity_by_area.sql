-- uses: placed_permits
SELECT
    name AS community_area,
    year(issue_date)::INT AS issue_year,
    count(DISTINCT permit_) AS permit_count,
    count(DISTINCT permit_) FILTER (_permit_type = 'PERMIT - WRECKING/DEMOLITION')
        AS demolition_count,
    count(DISTINCT permit_) FILTER (_permit_type = 'PERMIT - NEW CONSTRUCTION')
        AS new_construction_count
FROM placed_permits
WHERE layer = 'areas' AND strictly_inside
  AND name IS NOT NULL AND permit_ IS NOT NULL AND issue_date IS NOT NULL
GROUP BY ALL
