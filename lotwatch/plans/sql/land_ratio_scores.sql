-- Each cohort parcel with its model-free score and whether it was demolished.
-- uses: parcel_cohort, assessment_snapshot, demolition_labels
SELECT
    pin14, address, property_class, land_val, building_val,
    CASE WHEN land_ratio >= 0 AND land_ratio < 1 THEN land_ratio ELSE 0 END AS score,
    demolished_within_3yr IS NOT NULL AS positive
FROM parcel_cohort
LEFT JOIN assessment_snapshot USING (pin14)
LEFT JOIN demolition_labels USING (pin14)
