-- uses: known_assessments, parcel_cohort
SELECT
    *,
    total_val - land_val AS building_val,
    CASE WHEN total_val > 0 THEN land_val / total_val END AS land_ratio
FROM known_assessments SEMI JOIN parcel_cohort USING (pin14)
