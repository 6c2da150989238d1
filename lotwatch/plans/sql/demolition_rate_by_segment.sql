-- uses: parcel_feature_table
SELECT
    dimension,
    coalesce(value, 'UNKNOWN') AS segment,
    count(*) AS parcel_count,
    count(*) FILTER (demolished_within_3yr = 1) AS demolished_count,
    demolished_count / parcel_count AS demolition_rate,
    coalesce(
        demolition_rate / (SELECT nullif(avg(t.demolished_within_3yr), 0) FROM parcel_feature_table t), 0
    ) AS lift
FROM parcel_feature_table
UNPIVOT INCLUDE NULLS (value FOR dimension IN (community_area, zone_class, property_class, char_ext_wall))
GROUP BY dimension, segment
