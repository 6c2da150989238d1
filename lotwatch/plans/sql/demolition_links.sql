-- The demolition permits of the outcome window, once per linked PIN and tier.
-- uses: addressed_permits, listed_permits, placed_permits, claiming_permits
SELECT pin14, permit_, issue_date
FROM (
    SELECT pin14, permit_, _permit_type, issue_date FROM addressed_permits
    UNION ALL SELECT pin14, permit_, _permit_type, issue_date FROM listed_permits
    UNION ALL SELECT name, permit_, _permit_type, issue_date
    FROM placed_permits
    ANTI JOIN (FROM claiming_permits WHERE year(issue_date) BETWEEN 2024 AND 2026)
        USING (permit_, _permit_type)
    WHERE layer = 'map' AND distance = 0
)
WHERE year(issue_date) BETWEEN 2024 AND 2026 AND _permit_type = 'PERMIT - WRECKING/DEMOLITION'
