-- uses: baseline_top_parcels
SELECT
    dimension,
    coalesce(value, 'UNKNOWN') AS segment,
    count(*) AS parcel_count,
    count(*) / (SELECT count(*) FROM baseline_top_parcels) AS share,
    row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, segment)::INT AS segment_rank
FROM baseline_top_parcels
UNPIVOT INCLUDE NULLS (value FOR dimension IN (community_area, property_class))
GROUP BY dimension, segment
