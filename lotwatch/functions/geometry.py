"""Planar geometry on nested arrays.

A *shape* is an array of polygons. Each polygon is a shell followed by its holes, and each of those
rings is a closed array of ``(x, y)`` vertices. *Edges* are a flat array of ``(x1, y1, x2, y2)``
segments. Arguments typed ``str`` are column names or SQL expressions. No function fails on a
malformed shape.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Location of a point relative to a shape.
OUTSIDE, INSIDE, ON_BOUNDARY = 0, 1, 2

# Grid coordinates are clamped to this magnitude, where a double no longer has inch precision. Anything
# beyond it falls in the outermost cells, so a cell index cannot overflow.
MAX_GRID_INDEX = 2.0**50


def is_finite(value: str) -> str:
    """Return a SQL predicate for finite values. Spark sorts NaN above infinity, so NaN is rejected too."""
    return f"abs({value}) < double('inf')"


def has_valid_coordinates(point: str) -> Column:
    """Check that both coordinates of the point are finite. Never returns null."""
    return F.expr(
        f"coalesce({is_finite(f'{point}.x')} AND {is_finite(f'{point}.y')}, false)"
    )


def cell_number(coordinate: str, size: str) -> str:
    return f"floor(greatest(least({coordinate}, {MAX_GRID_INDEX}D), -{MAX_GRID_INDEX}D) / {size})"


def get_vertices(shape: str) -> Column:
    """Return the vertices of all rings of a shape."""
    return F.flatten(F.flatten(shape))


def shape_id(shape: str) -> Column:
    """Return a 128-bit hash string that is equal for identical shapes."""
    counts = f"size(flatten({shape})), size(flatten(flatten({shape})))"
    return F.expr(
        f"concat(hex(xxhash64({counts}, {shape})), '-', hex(xxhash64({shape}, {counts})))"
    )


def _ring_edges(ring: str, x0: str = "0D", y0: str = "0D") -> str:
    edge_count = f"greatest(size({ring}) - 1, 0)"
    return f"""zip_with(slice({ring}, 1, {edge_count}), slice({ring}, 2, {edge_count}),
        (a, b) -> struct(a.x - {x0} AS x1, a.y - {y0} AS y1, b.x - {x0} AS x2, b.y - {y0} AS y2))"""


def get_edges(shape: str) -> Column:
    """Return the edges of all rings of a shape."""
    return F.expr(
        f"flatten(transform(flatten({shape}), ring -> {_ring_edges('ring')}))"
    )


def _orientation_sql(x: str, y: str) -> str:
    """Return a SQL cross product that is positive if the point is left of edge ``e`` and zero if collinear."""
    return f"((e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1))"


def locate_point(edges: str, x: str, y: str) -> Column:
    """Classify a point as ``OUTSIDE``, ``INSIDE`` or ``ON_BOUNDARY`` by ray casting in the +x direction.

    Edges whose y-range excludes the point may be omitted. There is no division, so a point on a
    slanted edge is detected whenever the products are exact.
    """
    orientation = _orientation_sql(x, y)
    return F.expr(f"""aggregate({edges}, {OUTSIDE}, (place, e) -> CASE
              WHEN place = {ON_BOUNDARY}
                OR {y} < least(e.y1, e.y2) OR {y} > greatest(e.y1, e.y2)
                OR {x} > greatest(e.x1, e.x2) THEN place
              WHEN {x} >= least(e.x1, e.x2) AND {orientation} = 0D THEN {ON_BOUNDARY}
              WHEN (e.y1 > {y}) != (e.y2 > {y})
               AND ({x} < least(e.x1, e.x2) OR ({orientation} > 0D) = (e.y2 > e.y1)) THEN 1 - place
              ELSE place END)""")


def distance_to_edges(edges: str, x: str, y: str) -> Column:
    """Return the distance from a point to the nearest edge."""
    orientation = _orientation_sql(x, y)

    def squared_norm(dx: str, dy: str) -> str:
        return f"(power({dx}, 2) + power({dy}, 2))"

    return F.expr(
        f"""sqrt(array_min(transform({edges}, e -> CASE
              WHEN ({x} - e.x1) * (e.x2 - e.x1) + ({y} - e.y1) * (e.y2 - e.y1) <= 0D
                THEN {squared_norm(f"{x} - e.x1", f"{y} - e.y1")}
              WHEN ({x} - e.x2) * (e.x2 - e.x1) + ({y} - e.y2) * (e.y2 - e.y1) >= 0D
                THEN {squared_norm(f"{x} - e.x2", f"{y} - e.y2")}
              ELSE try_divide(power({orientation}, 2), {squared_norm("e.x2 - e.x1", "e.y2 - e.y1")}) END)))"""
    )


def centre_of_mass(shape: str, x0: str, y0: str) -> Column:
    """Return a shape's centroid and area as ``(x, y, area)``, or null if it has no area.

    The shoelace sums are taken relative to the nearby point ``(x0, y0)``, which avoids precision loss
    far from the origin. Shells add and holes subtract, regardless of winding order.
    """
    zero_sums = "struct(0D AS twice_area, 0D AS mx, 0D AS my)"
    cross = "(e.x1 * e.y2 - e.x2 * e.y1)"
    ring_sums = f"""aggregate({_ring_edges("ring", x0, y0)}, {zero_sums},
        (s, e) -> struct(s.twice_area + {cross} AS twice_area,
                         s.mx + (e.x1 + e.x2) * {cross} AS mx,
                         s.my + (e.y1 + e.y2) * {cross} AS my),
        s -> struct(s AS sums, signum(s.twice_area) * if(position = 0, 1D, -1D) AS sign))"""
    rings = f"flatten(transform({shape}, polygon -> transform(polygon, (ring, position) -> {ring_sums})))"
    return F.expr(
        f"""aggregate({rings}, {zero_sums},
            (t, r) -> struct(t.twice_area + r.sign * r.sums.twice_area AS twice_area,
                             t.mx + r.sign * r.sums.mx AS mx,
                             t.my + r.sign * r.sums.my AS my),
            t -> CASE WHEN t.twice_area > 0D THEN struct({x0} + t.mx / (3D * t.twice_area) AS x,
                                                         {y0} + t.my / (3D * t.twice_area) AS y,
                                                         t.twice_area / 2D AS area) END)"""
    )


def point_from_geojson(text: Column) -> Column:
    """Parse a GeoJSON ``Point`` into ``(x, y)``. Return null for any other input."""
    position = _parse_coordinates(text, depth=1)
    return F.when(position.isNotNull(), _to_vertex(position))


def shape_from_geojson(text: Column) -> Column:
    """Parse a GeoJSON ``Polygon`` or ``MultiPolygon`` into a shape. Return null for any other input."""
    geometry_type = F.get_json_object(text, "$.type")
    polygons = F.when(
        geometry_type == "MultiPolygon", _parse_coordinates(text, depth=4)
    ).when(geometry_type == "Polygon", F.array(_parse_coordinates(text, depth=3)))
    return F.transform(
        polygons,
        lambda rings: F.transform(rings, lambda ring: F.transform(ring, _to_vertex)),
    )


def _parse_coordinates(text: Column, depth: int) -> Column:
    return F.from_json(
        text, f"coordinates {'array<' * depth}double{'>' * depth}"
    ).coordinates


def _to_vertex(position: Column) -> Column:
    return F.struct(F.get(position, 0).alias("x"), F.get(position, 1).alias("y"))
