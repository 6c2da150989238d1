"""Spatial joins between points and shapes, using a grid index lookup followed by an exact geometry test.

The two inputs must not share column names. The result contains all input columns except the shape
column. Duplicate shape rows are matched only once.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions import geometry
from lotwatch.operators.frames import with_column_once
from lotwatch.operators.grid import (
    BBOX_DISTANCE,
    LOT_CELL_FT,
    WORKING_COLUMNS,
    find_candidate_pairs,
    with_bbox,
)
from lotwatch.session import as_table


def intersects_join(
    points: DataFrame,
    point: str,
    shapes: DataFrame,
    shape: str,
    cell_ft: float = LOT_CELL_FT,
) -> DataFrame:
    """Join points to the shapes that cover them, including the boundary. Adds ``strictly_inside``."""
    pairs = find_candidate_pairs(points, point, shapes, shape, 0.0, cell_ft)
    point_location = (
        F.when(
            F.expr("_edges IS NOT NULL"), geometry.locate_point("_edges", "_x", "_y")
        )
        .when(
            F.expr("_west < _x AND _x < _east AND _south < _y AND _y < _north"),
            geometry.INSIDE,
        )
        .otherwise(geometry.ON_BOUNDARY)
    )
    return (
        with_column_once(pairs, "_place", point_location)
        .filter(f"_place != {geometry.OUTSIDE}")
        .selectExpr("*", f"_place = {geometry.INSIDE} AS strictly_inside")
        .drop(*WORKING_COLUMNS, "_place")
    )


def contains_join(
    points: DataFrame,
    point: str,
    shapes: DataFrame,
    shape: str,
    cell_ft: float = LOT_CELL_FT,
) -> DataFrame:
    """Join points to the shapes that contain them, excluding the boundary."""
    pairs = intersects_join(points, point, shapes, shape, cell_ft)
    return pairs.filter("strictly_inside").drop("strictly_inside")


def distance_join(
    points: DataFrame,
    point: str,
    shapes: DataFrame,
    shape: str,
    max_ft: float,
    cell_ft: float = LOT_CELL_FT,
) -> DataFrame:
    """Join points to the shapes at most ``max_ft`` away. Adds ``distance_ft``, which is 0 inside a shape."""
    pairs = find_candidate_pairs(points, point, shapes, shape, max_ft, cell_ft)
    distance = F.when(F.expr("_edges IS NULL"), F.expr(BBOX_DISTANCE)).otherwise(
        _edge_distance()
    )
    pairs_with_distance = with_column_once(pairs, "distance_ft", distance)
    return pairs_with_distance.filter(F.col("distance_ft") <= max_ft).drop(
        *WORKING_COLUMNS
    )


def within_distance_join(
    points: DataFrame,
    point: str,
    shapes: DataFrame,
    shape: str,
    max_ft: float,
    cell_ft: float = LOT_CELL_FT,
) -> DataFrame:
    """Return the ``distance_join`` pairs, skipping the exact distance if the bounding box guarantees a match."""
    if max_ft == 0:
        return intersects_join(points, point, shapes, shape, cell_ft).drop(
            "strictly_inside"
        )
    pairs = find_candidate_pairs(points, point, shapes, shape, max_ft, cell_ft)
    # A shape touches every side of its bounding box, so it is in range if an entire side is.
    dx_squared = "(power(_x - _west, 2), power(_x - _east, 2))"
    dy_squared = "(power(_y - _south, 2), power(_y - _north, 2))"
    distance_upper_bound = f"sqrt(least(least{dx_squared} + greatest{dy_squared}, greatest{dx_squared} + least{dy_squared}))"
    is_within_distance = F.expr(
        f"_edges IS NULL OR {distance_upper_bound} < {float(max_ft)}D"
    ) | (_edge_distance() <= max_ft)
    return (
        with_column_once(pairs, "_near", is_within_distance)
        .filter("_near")
        .drop(*WORKING_COLUMNS, "_near")
    )


def prefilter_nearby_shapes(
    points: DataFrame, point: str, shapes: DataFrame, shape: str, max_ft: float
) -> DataFrame:
    """Return the shapes that may be within ``max_ft`` of a point. The result can include false positives.

    With few points this is a plain scan, so a subsequent exact join shuffles only the remaining shapes.
    """
    cell_index = partial(
        geometry.cell_number, size=f"{float(max_ft + 2 * LOT_CELL_FT)}D"
    )
    nearby_cells = (
        points.filter(geometry.has_valid_coordinates(point))
        .selectExpr(
            f"{cell_index(f'{point}.y')} AS _row",
            f"{cell_index(f'{point}.x')} AS _column",
        )
        .selectExpr("explode(sequence(_row - 1, _row + 1)) AS _row", "_column")
        .selectExpr(
            "_row",
            "explode(sequence(_column - 1, _column + 1)) AS _column",
            "true AS _near",
        )
    )
    return (
        with_bbox(shapes, shape)
        .selectExpr(
            "*", f"{cell_index('_south')} AS _row", f"{cell_index('_west')} AS _column"
        )
        .join(as_table(nearby_cells.distinct()), ["_row", "_column"], "left")
        # Always keep large shapes, since one bounding box corner is not enough to rule them out.
        .filter(
            f"_near OR greatest(_east - _west, _north - _south) >= {2 * LOT_CELL_FT}D"
        )
        .select(*shapes.columns)
    )


def prepared_shape_centroid(shape: str) -> Column:
    """Return the centroid ``(x, y, area)`` of a shape. Requires the columns added by ``with_bbox``."""
    bbox_centroid = F.expr(
        "struct((_west + _east) / 2 AS x, (_south + _north) / 2 AS y, (_east - _west) * (_north - _south) AS area)"
    )
    return F.when(F.col("_rectangle"), bbox_centroid).otherwise(
        geometry.centre_of_mass(shape, "_west", "_south")
    )


def with_centroid(df: DataFrame, shape: str) -> DataFrame:
    """Replace the shape column with a ``centroid`` struct of ``(x, y, area)``. Shapes with no area are dropped."""
    return (
        with_column_once(
            with_bbox(df, shape), "centroid", prepared_shape_centroid(shape)
        )
        .filter("centroid.area > 0")
        .select(*(column for column in df.columns if column != shape), "centroid")
    )


def _edge_distance() -> Column:
    is_covered = F.expr(f"{BBOX_DISTANCE} = 0") & (
        geometry.locate_point("_edges", "_x", "_y") != geometry.OUTSIDE
    )
    return F.when(is_covered, 0.0).otherwise(
        geometry.distance_to_edges("_edges", "_x", "_y")
    )
