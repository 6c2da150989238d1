-- uses: active_parcels
SELECT
    pin14, pin10, address, city,
    building_age::DOUBLE AS building_age_raw,
    if(isnan(building_size), NULL, building_size) AS building_size_raw,
    if(isnan(lot_size), NULL, lot_size) AS lot_size_raw,
    property_class,
    CASE WHEN json_valid(address_latest) THEN address_latest ->> '$.name' END AS taxpayer_name,
    coalesce(regexp_matches(upper(taxpayer_name), 'LLC|INC|CORP|TRUST'), false)::INT AS is_llc_owner
FROM active_parcels
WHERE geom_2025 IS NOT NULL
  AND property_class <> '2-99'
  AND (starts_with(property_class, '2') OR property_class = '1-00')
