-- uses: parcel_feature_table, area_demolition_counts
SELECT t.* REPLACE (coalesce(a.nearby_demo_count_2yr, 0)::DOUBLE AS nearby_demo_count_2yr)
FROM parcel_feature_table t LEFT JOIN area_demolition_counts a USING (pin14)
