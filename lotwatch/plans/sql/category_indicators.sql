-- uses: parcel_cohort, parcel_community_area, building_snapshot, top_categories
SELECT pin14, indicator, (dense_rank() OVER (ORDER BY place, indicator) - 1)::INT AS indicator_index
FROM (
    SELECT
        pin14,
        unnest([1, 2, 3]) AS place,
        unnest([
            'ca_' || coalesce(a.category, 'OTHER'),
            'pc_' || coalesce(c.category, 'OTHER'),
            'ew_' || coalesce(char_ext_wall, 'UNKNOWN')
        ]) AS indicator
    FROM parcel_cohort
    LEFT JOIN parcel_community_area USING (pin14)
    LEFT JOIN building_snapshot USING (pin14)
    LEFT JOIN top_categories a ON a.column_name = 'community_area' AND a.category = community_area
    LEFT JOIN top_categories c ON c.column_name = 'property_class' AND c.category = property_class
)
