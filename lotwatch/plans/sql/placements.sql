-- Every point that matters, measured against each shape whose box is within its reach.
-- uses: outlines, parcel_centroids
WITH probes AS (
    SELECT layer, px, py, max(reach) AS reach
    FROM (
        SELECT 'roll' AS layer, geom_3435.x AS px, geom_3435.y AS py, 1640 AS reach
        FROM permits
        WHERE year(issue_date) IN (2022, 2023)
          AND _permit_type IN ('PERMIT - WRECKING/DEMOLITION', 'PERMIT - NEW CONSTRUCTION')
        UNION ALL SELECT 'roll', geom_3435.x, geom_3435.y, 10 FROM permits
        UNION ALL SELECT unnest(['map', 'areas']), geom_3435.x, geom_3435.y, 0 FROM permits
        UNION ALL SELECT unnest(['zones', 'areas']), centroid_x, centroid_y, 0 FROM parcel_centroids
    )
    GROUP BY ALL
),
shapes AS MATERIALIZED (SELECT *, row_number() OVER () AS shape FROM outlines),
pairs AS (
    SELECT shape, px, py
    FROM probes JOIN shapes USING (layer)
    WHERE px + reach >= west AND px - reach <= east AND py + reach >= south AND py - reach <= north
),
measured AS (
    SELECT
        shape, layer, name, px, py,
        e.dx * (py - e.y) - e.dy * (px - e.x) AS side,
        e.dx * (px - e.x) + e.dy * (py - e.y) AS along,
        CASE
            WHEN along <= 0 THEN (px - e.x) ** 2 + (py - e.y) ** 2
            WHEN along >= e.dx ** 2 + e.dy ** 2 THEN (px - e.x - e.dx) ** 2 + (py - e.y - e.dy) ** 2
            ELSE side ** 2 / (e.dx ** 2 + e.dy ** 2)
        END AS squared_gap,
        (e.y > py) <> (e.y + e.dy > py) AND side * e.dy > 0 AS crossed
    FROM pairs JOIN (SELECT shape, layer, name, unnest(edges) AS e FROM shapes) USING (shape)
)
SELECT
    layer, name, px, py,
    count(*) FILTER (crossed) % 2 = 1 AND min(squared_gap) > 0 AS strictly_inside,
    if(strictly_inside, 0, sqrt(min(squared_gap))) AS distance
FROM measured
GROUP BY shape, layer, name, px, py
