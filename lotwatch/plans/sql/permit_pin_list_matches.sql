-- uses: listed_permits, active_parcels
SELECT
    permit_, pin14,
    count(*) AS mention_count,
    CASE
        WHEN pin14 IN (SELECT pin14 FROM active_parcels) THEN 'active'
        WHEN pin14 IN (SELECT pin14 FROM parcels) THEN 'inactive'
        ELSE 'unknown'
    END AS pin_state
FROM listed_permits
WHERE permit_ IS NOT NULL
GROUP BY permit_, pin14
