"""Column names shared by the feature table, the model and the exports."""

PIN = "pin14"
LABEL = "demolished_within_3yr"
PROBABILITY = "demolition_probability"

# The model's numeric inputs, in design matrix order.
NUMERIC_FEATURES = (
    "land_ratio",
    "land_val",
    "building_val",
    "land_val_change_pct",
    "building_val_change_pct",
    "building_age",
    "underbuilt_ratio",
    "violation_count_5yr",
    "has_open_violation",
    "years_since_renovation",
    "renovation_investment",
    "nearby_demo_count_2yr",
    "nearby_new_construction_count",
    "is_llc_owner",
    "is_vacant",
    "in_tax_sale",
    "sale_year",
    "sale_price",
    "sale_price_to_assessed_ratio",
    "lot_size_sf",
)

# Feature table columns, in output order.
FEATURE_TABLE_COLUMNS = (
    PIN,
    "pin10",
    "address",
    "city",
    "building_age_raw",
    "building_size_raw",
    "lot_size_raw",
    "property_class",
    "taxpayer_name",
    "is_llc_owner",
    "land_ratio",
    "land_val",
    "building_val",
    "total_val",
    "land_val_change_pct",
    "building_val_change_pct",
    "building_age",
    "char_bldg_sf",
    "char_land_sf",
    "char_ext_wall",
    LABEL,
    "violation_count_5yr",
    "has_open_violation",
    "years_since_renovation",
    "renovation_investment",
    "sale_year",
    "sale_price",
    "is_vacant",
    "zone_class",
    "max_far",
    "community_area",
    "nearby_demo_count_2yr",
    "nearby_new_construction_count",
    "in_tax_sale",
    "lot_size_sf",
    "underbuilt_ratio",
    "sale_price_to_assessed_ratio",
)
