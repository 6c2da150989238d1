-- uses: parcel_cohort, parcel_zoning, building_snapshot
SELECT
    zone_class, max_far,
    count(*) AS parcel_count,
    median(char_bldg_sf / char_land_sf / max_far) AS median_underbuilt_ratio,
    sum(greatest(max_far * char_land_sf - char_bldg_sf, 0)) AS unused_floor_sf
FROM parcel_cohort JOIN parcel_zoning USING (pin14) JOIN building_snapshot USING (pin14)
WHERE max_far > 0 AND char_land_sf > 0 AND char_bldg_sf IS NOT NULL
GROUP BY zone_class, max_far
