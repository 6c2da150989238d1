SELECT
    CASE
        WHEN city IS DISTINCT FROM 'TARNWICK' THEN 'other_city'
        WHEN deleted_at IS NOT NULL THEN 'deleted'
        WHEN geom_2025 IS NULL THEN 'no_geometry'
        WHEN property_class = '2-99' THEN 'condominium'
        WHEN starts_with(property_class, '2') OR property_class = '1-00' THEN 'cohort'
        ELSE 'other_class'
    END AS outcome,
    count(*) AS parcel_count,
    count(DISTINCT pin10) AS site_count,
    count(*) / (SELECT count(*) FROM parcels) AS share
FROM parcels
GROUP BY outcome
