-- uses: parcel_cohort, latest_market_sale, assessment_snapshot
SELECT
    property_class, sale_year,
    count(*) AS parcel_count,
    quantile_cont(sale_price / total_val, 0.25) AS ratio_p25,
    quantile_cont(sale_price / total_val, 0.5) AS ratio_median,
    quantile_cont(sale_price / total_val, 0.75) AS ratio_p75
FROM parcel_cohort JOIN latest_market_sale USING (pin14) JOIN assessment_snapshot USING (pin14)
WHERE total_val > 0
GROUP BY property_class, sale_year
