-- uses: permit_parcel_links
WITH works AS (
    SELECT
        pin14, _permit_type, issue_date,
        min(issue_date) FILTER (_permit_type = 'PERMIT - WRECKING/DEMOLITION')
            OVER (PARTITION BY pin14) AS demolished_on
    FROM permits JOIN permit_parcel_links USING (permit_)
)
SELECT
    pin14, demolished_on,
    min(issue_date) FILTER (_permit_type = 'PERMIT - NEW CONSTRUCTION' AND issue_date >= demolished_on)
        AS rebuilt_on,
    (rebuilt_on - demolished_on)::INT AS days_to_rebuild
FROM works
WHERE demolished_on IS NOT NULL
GROUP BY pin14, demolished_on
