-- uses: active_parcels, placements
WITH covering AS (
    SELECT px, py, list(lower(address)) AS addresses
    FROM placements JOIN active_parcels ON pin14 = name
    WHERE layer = 'roll' AND distance = 0
    GROUP BY px, py
)
SELECT
    year(issue_date)::INT AS issue_year,
    count(*) AS row_count,
    count(*) FILTER (list_contains(addresses, lower(address))) AS on_own_parcel,
    count(*) FILTER (NOT list_contains(addresses, lower(address))) AS on_other_parcel,
    count(*) FILTER (addresses IS NULL) AS on_no_parcel
FROM permits LEFT JOIN covering ON px = geom_3435.x AND py = geom_3435.y
WHERE issue_date IS NOT NULL AND isfinite(geom_3435.x + geom_3435.y)
  AND lower(address) IN (SELECT lower(a.address) FROM active_parcels a)
GROUP BY issue_year
