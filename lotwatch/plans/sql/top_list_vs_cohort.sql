-- uses: feature_values, baseline_top_parcels
SELECT
    population,
    feature AS measure,
    count(value) AS value_count,
    avg(value) AS mean,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS "median",
    quantile_cont(value, 0.75) AS p75
FROM (
    SELECT 'cohort' AS population, * FROM feature_values
    UNION ALL SELECT 'top_list', * FROM feature_values SEMI JOIN baseline_top_parcels USING (pin14)
)
WHERE feature IN ('land_ratio', 'building_age', 'is_llc_owner', 'is_vacant', 'in_tax_sale')
GROUP BY population, feature
