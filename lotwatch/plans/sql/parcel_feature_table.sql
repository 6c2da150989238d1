-- uses: parcel_cohort, assessment_snapshot, assessed_value_change, building_snapshot
-- uses: demolition_labels, violation_features, renovation_features, latest_market_sale
-- uses: registry_flags, parcel_zoning, parcel_community_area
-- uses: nearby_demolitions, nearby_new_construction
SELECT
    c.*,
    a.land_ratio, a.land_val, a.building_val, a.total_val,
    land_val_change_pct, building_val_change_pct,
    building_age, char_bldg_sf, char_land_sf, char_ext_wall,
    coalesce(demolished_within_3yr, 0)::DOUBLE AS demolished_within_3yr,
    coalesce(violation_count_5yr, 0)::DOUBLE AS violation_count_5yr,
    coalesce(has_open_violation, 0)::DOUBLE AS has_open_violation,
    coalesce(years_since_renovation, 99) AS years_since_renovation,
    coalesce(renovation_investment, 0) AS renovation_investment,
    sale_year::DOUBLE AS sale_year,
    sale_price,
    coalesce(is_vacant, 0)::DOUBLE AS is_vacant,
    zone_class, max_far, community_area,
    coalesce(nearby_demo_count_2yr, 0)::DOUBLE AS nearby_demo_count_2yr,
    coalesce(nearby_new_construction_count, 0)::DOUBLE AS nearby_new_construction_count,
    coalesce(in_tax_sale, 0)::DOUBLE AS in_tax_sale,
    char_land_sf AS lot_size_sf,
    CASE WHEN char_land_sf > 0 AND max_far > 0 THEN char_bldg_sf / char_land_sf / max_far END
        AS underbuilt_ratio,
    CASE WHEN total_val > 0 THEN sale_price / total_val END AS sale_price_to_assessed_ratio
FROM parcel_cohort c
LEFT JOIN assessment_snapshot a USING (pin14)
LEFT JOIN assessed_value_change USING (pin14)
LEFT JOIN building_snapshot USING (pin14)
LEFT JOIN demolition_labels USING (pin14)
LEFT JOIN violation_features USING (pin14)
LEFT JOIN renovation_features USING (pin14)
LEFT JOIN latest_market_sale USING (pin14)
LEFT JOIN registry_flags USING (pin14)
LEFT JOIN parcel_zoning USING (pin14)
LEFT JOIN parcel_community_area USING (pin14)
LEFT JOIN nearby_demolitions USING (pin14)
LEFT JOIN nearby_new_construction USING (pin14)
