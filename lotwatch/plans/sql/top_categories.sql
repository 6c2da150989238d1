-- uses: parcel_cohort, parcel_community_area
SELECT
    column_name, category,
    count(*) AS parcel_count,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category)::INT AS category_rank
FROM (FROM parcel_cohort LEFT JOIN parcel_community_area USING (pin14))
UNPIVOT (category FOR column_name IN (community_area, property_class))
GROUP BY column_name, category
QUALIFY category_rank <= if(column_name = 'community_area', 30, 20)
