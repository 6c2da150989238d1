-- uses: active_parcels, known_assessments
SELECT
    min(ratio) AS "min",
    quantile_cont(ratio, 0.25) AS p25,
    quantile_cont(ratio, 0.5) AS "median",
    quantile_cont(ratio, 0.75) AS p75,
    max(ratio) AS "max",
    count(*) AS parcel_count
FROM (
    SELECT land_val / total_val AS ratio
    FROM active_parcels JOIN known_assessments USING (pin14)
    WHERE starts_with(property_class, '2') AND total_val <> 0
)
WHERE ratio >= 0 AND ratio <= 1
