-- One row per cohort parcel and numeric feature, gaps included, with the feature's place in a vector.
-- uses: parcel_feature_table
SELECT pin14, demolished_within_3yr AS label, feature, place, (to_json(t) ->> feature)::DOUBLE AS value
FROM parcel_feature_table t, unnest([
    'land_ratio', 'land_val', 'building_val', 'land_val_change_pct', 'building_val_change_pct',
    'building_age', 'underbuilt_ratio', 'violation_count_5yr', 'has_open_violation',
    'years_since_renovation', 'renovation_investment', 'nearby_demo_count_2yr',
    'nearby_new_construction_count', 'is_llc_owner', 'is_vacant', 'in_tax_sale', 'sale_year',
    'sale_price', 'sale_price_to_assessed_ratio', 'lot_size_sf'
]) WITH ORDINALITY AS names (feature, place)
