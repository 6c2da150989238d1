-- The shapes of all four map layers, with their bounding boxes and edges.
-- uses: active_parcels
SELECT
    layer, name,
    list_min([v.x FOR v IN flatten(flatten(geom))]) AS west,
    list_max([v.x FOR v IN flatten(flatten(geom))]) AS east,
    list_min([v.y FOR v IN flatten(flatten(geom))]) AS south,
    list_max([v.y FOR v IN flatten(flatten(geom))]) AS north,
    flatten([
        [
            {'x': r[i].x, 'y': r[i].y, 'dx': r[i + 1].x - r[i].x, 'dy': r[i + 1].y - r[i].y}
            FOR i IN range(1, len(r))
        ]
        FOR r IN flatten(geom)
    ]) AS edges
FROM (
    SELECT 'roll' AS layer, pin14 AS name, geom_2025 AS geom FROM active_parcels
    UNION ALL SELECT 'map', pin14, geom FROM parcel_shapes WHERE pin14 IS NOT NULL
    UNION ALL SELECT 'zones', zone_class, geom FROM zoning_districts
    UNION ALL SELECT 'areas', community, geom FROM community_areas
)
