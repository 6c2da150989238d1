SELECT
    table_name,
    CASE
        WHEN coalesce(m.pin, '') = '' THEN 'missing'
        WHEN p.pin14 IS NULL THEN 'unknown'
        WHEN p.city = 'TARNWICK' AND p.deleted_at IS NULL THEN 'active'
        ELSE 'inactive'
    END AS pin_state,
    count(*) AS row_count,
    count(DISTINCT m.pin) AS pin_count
FROM (
    SELECT 'assessed_values' AS table_name, pin FROM assessed_values
    UNION ALL SELECT 'building_characteristics', pin FROM building_characteristics
    UNION ALL SELECT 'parcel_shapes', pin14 FROM parcel_shapes
    UNION ALL SELECT 'property_sales', pin14 FROM property_sales
    UNION ALL SELECT 'vacancy_registry', pin14 FROM vacancy_registry
    UNION ALL SELECT 'tax_sales', pin14 FROM tax_sales
) m
LEFT JOIN parcels p ON p.pin14 = m.pin
GROUP BY ALL
