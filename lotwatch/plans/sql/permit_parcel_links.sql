-- uses: addressed_permits, listed_permits, permits_near_parcels, claiming_permits
SELECT
    permit_, pin14,
    bool_or(tier = 1) AS by_address, bool_or(tier = 2) AS by_pin_list, bool_or(tier = 3) AS by_location
FROM (
    SELECT permit_, pin14, 1 AS tier FROM addressed_permits
    UNION ALL SELECT permit_, pin14, 2 FROM listed_permits
    UNION ALL SELECT permit_, pin14, 3 FROM permits_near_parcels ANTI JOIN claiming_permits USING (permit_)
)
WHERE permit_ IS NOT NULL
GROUP BY permit_, pin14
