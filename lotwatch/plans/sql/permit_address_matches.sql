-- uses: addressed_permits
SELECT permit_, pin14, count(*) AS row_count, count(*) OVER (PARTITION BY permit_) AS parcel_count
FROM addressed_permits
WHERE permit_ IS NOT NULL
GROUP BY permit_, pin14
