-- uses: parcel_cohort, demolition_labels
SELECT
    count(*) AS parcel_count,
    count(demolished_within_3yr) AS demolished_count,
    parcel_count - demolished_count AS standing_count,
    demolished_count / nullif(parcel_count, 0) AS base_rate,
    standing_count / nullif(demolished_count, 0) AS scale_pos_weight
FROM parcel_cohort LEFT JOIN demolition_labels USING (pin14)
