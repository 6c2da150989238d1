-- uses: feature_values, median_imputation, category_indicators
SELECT
    pin14,
    label::INT AS demolished_within_3yr,
    numbers || [list_contains(ones, i)::DOUBLE FOR i IN range(width)] AS features
FROM (
    SELECT pin14, label, list(coalesce(value, fill_value) ORDER BY place) AS numbers
    FROM feature_values JOIN median_imputation USING (feature)
    GROUP BY pin14, label
)
JOIN (
    SELECT pin14, list(indicator_index) AS ones, max(max(indicator_index)) OVER () + 1 AS width
    FROM category_indicators
    GROUP BY pin14
) USING (pin14)
