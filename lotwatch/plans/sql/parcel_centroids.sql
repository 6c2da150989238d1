-- uses: active_parcels
WITH polygons AS (SELECT pin14, unnest(geom_2025) AS polygon FROM active_parcels),
rings AS (SELECT pin14, unnest(polygon) AS r, generate_subscripts(polygon, 1) AS place FROM polygons),
sums AS (
    SELECT
        pin14,
        [r[i].x * r[i + 1].y - r[i + 1].x * r[i].y FOR i IN range(1, len(r))] AS crosses,
        list_sum(crosses) AS twice_area,
        list_sum([(r[i].x + r[i + 1].x) * crosses[i] FOR i IN range(1, len(r))]) AS moment_x,
        list_sum([(r[i].y + r[i + 1].y) * crosses[i] FOR i IN range(1, len(r))]) AS moment_y,
        sign(twice_area) * if(place = 1, 1, -1) AS weight
    FROM rings
)
SELECT
    pin14,
    sum(weight * moment_x) / (3 * sum(weight * twice_area)) AS centroid_x,
    sum(weight * moment_y) / (3 * sum(weight * twice_area)) AS centroid_y,
    sum(weight * twice_area) / 2 AS area_sf
FROM sums
GROUP BY pin14
HAVING area_sf > 0
