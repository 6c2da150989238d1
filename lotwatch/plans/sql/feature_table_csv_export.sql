-- uses: parcel_feature_table
SELECT * REPLACE (
    nullif(nullif(pin14, ''), 'nan') AS pin14,
    nullif(nullif(pin10, ''), 'nan') AS pin10,
    nullif(nullif(address, ''), 'nan') AS address,
    nullif(nullif(taxpayer_name, ''), 'nan') AS taxpayer_name,
    nullif(nullif(char_ext_wall, ''), 'nan') AS char_ext_wall,
    nullif(nullif(zone_class, ''), 'nan') AS zone_class,
    nullif(nullif(community_area, ''), 'nan') AS community_area
)
FROM parcel_feature_table
