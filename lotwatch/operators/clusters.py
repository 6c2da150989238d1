"""Distance-based event clustering that avoids all-pairs comparisons in dense areas."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.operators.components import connected_components
from lotwatch.operators.frames import skew_join, union_all
from lotwatch.operators.proximity import filter_located_events
from lotwatch.session import materialize

# Two subcells are compared point by point only if that takes at most this many comparisons.
MAX_COMPARISONS = 1024
SUBCELL_SPLIT_FACTOR = 4


def cluster_by_distance(
    events: DataFrame,
    key_col: str,
    point_col: str,
    max_ft: float,
    max_comparisons: int = MAX_COMPARISONS,
) -> DataFrame:
    """Compute single-linkage clusters, linking events whose points are at most ``max_ft`` apart.

    Returns ``connected_components`` with the keys as nodes. Points are assigned to grid cells small
    enough that all points in a cell are within range of each other. Each event is linked to its cell's
    smallest key, and two nearby cells are linked if any pair of their points is within range, so the
    graph stays linear in size.
    """
    # A power-of-two cell size keeps the division exact for coordinates of any magnitude.
    cell_size = 2.0 ** math.floor(math.log2(max_ft / 1.5))
    points = filter_located_events(events, key_col, point_col).select(
        F.col(key_col).alias("node"), f"{point_col}.x", f"{point_col}.y"
    )
    points = materialize(points.distinct())
    locations = points.groupBy("x", "y").agg(F.min("node").alias("node"))

    cells = materialize(_summarise_subcells(locations, cell_size, 1))
    intra_cell_edges = skew_join(
        points.withColumn("patch", _subcell_index(cell_size, 1)), cells, ["patch"]
    ).select(F.col("node").alias("a"), F.col("first.node").alias("b"))
    inter_cell_edges = _find_cell_edges(
        locations, cells, cell_size, max_ft, max_comparisons
    )
    return connected_components(union_all([intra_cell_edges, *inter_cell_edges]))


def _subcell_index(cell_size: float, resolution: int) -> Column:
    """Return a point's grid index when each cell is divided into ``resolution`` by ``resolution`` subcells."""

    def to_axis_index(coordinate: str) -> Column:
        """Floor the scaled coordinate, keeping it a double to avoid integer overflow."""
        scaled = F.col(coordinate) / (cell_size / resolution)
        return F.rint(scaled) + F.when(F.rint(scaled) > scaled, -1.0).otherwise(0.0)

    return F.struct(to_axis_index("x").alias("i"), to_axis_index("y").alias("j"))


def _summarise_subcells(
    locations: DataFrame, cell_size: float, resolution: int
) -> DataFrame:
    """Return each non-empty subcell's location count, bounding box and representative (smallest-key) location."""
    return locations.groupBy(_subcell_index(cell_size, resolution).alias("patch")).agg(
        F.count("*").cast("double").alias("places"),
        F.min(F.struct("node", "x", "y")).alias("first"),
        F.min("x").alias("west"),
        F.max("x").alias("east"),
        F.min("y").alias("south"),
        F.max("y").alias("north"),
    )


def _explode_offsets(
    index_col: str, scale: int, offsets: Sequence[tuple[int, int]]
) -> Column:
    shifted = (
        f"struct({index_col}.i * {scale} + {i} AS i, {index_col}.j * {scale} + {j} AS j)"
        for i, j in offsets
    )
    return F.expr(f"explode(array({', '.join(shifted)}))")


def _join_subcell_pairs(pairs: DataFrame, subcell_rows: DataFrame) -> DataFrame:
    """Join ``subcell_rows`` to both sides of each subcell pair, as the structs ``p`` and ``q``."""
    for side in ("p", "q"):
        side_rows = subcell_rows.select(
            F.col("patch").alias(f"patch_{side}"), F.struct("*").alias(side)
        )
        pairs = pairs.join(side_rows, f"patch_{side}")
    return pairs


def _find_cell_edges(
    locations: DataFrame,
    cells: DataFrame,
    cell_size: float,
    max_ft: float,
    max_comparisons: int,
) -> list[DataFrame]:
    """Return edges ``(a, b)`` between the smallest keys of cells with a pair of locations within ``max_ft``.

    Most cell pairs are resolved by their bounding boxes or representative locations, and sparse ones
    by pairwise comparison. Unresolved dense pairs are subdivided into smaller subcells and
    re-evaluated until none remain.
    """

    def is_in_range(dx: Column, dy: Column) -> Column:
        return dx * dx + dy * dy <= max_ft**2

    p, q = F.col("p"), F.col("q")
    bboxes_in_range = is_in_range(
        F.greatest(p.west - q.east, q.west - p.east, F.lit(0.0)),
        F.greatest(p.south - q.north, q.south - p.north, F.lit(0.0)),
    )
    pair_status = (
        F.when(is_in_range(p.first.x - q.first.x, p.first.y - q.first.y), "tied")
        .when(p.places * q.places <= max_comparisons, "sparse")
        .otherwise("crowded")
    )

    radius = math.ceil(max_ft / cell_size)
    forward_offsets = [
        offset
        for offset in product(range(-radius, radius + 1), repeat=2)
        if offset > (0, 0)
    ]
    subcell_offsets = list(product(range(SUBCELL_SPLIT_FACTOR), repeat=2))
    neighbours = cells.select(
        F.col("patch").alias("patch_p"),
        _explode_offsets("patch", 1, forward_offsets).alias("patch_q"),
    )
    pairs = _join_subcell_pairs(neighbours, cells).withColumns(
        {"a": p.first.node, "b": q.first.node}
    )

    edge_dfs, resolution = [], 1
    while True:
        classified = materialize(
            pairs.filter(bboxes_in_range).select(
                "a", "b", "patch_p", "patch_q", pair_status.alias("verdict")
            )
        )
        sparse_matches = _join_subcell_pairs(
            classified.filter("verdict = 'sparse'"),
            locations.withColumn("patch", _subcell_index(cell_size, resolution)),
        ).filter(is_in_range(p.x - q.x, p.y - q.y))
        edges = union_all(
            df.select("a", "b")
            for df in (classified.filter("verdict = 'tied'"), sparse_matches)
        )
        edge_dfs.append(materialize(edges.distinct()))

        dense_pairs = classified.filter("verdict = 'crowded'").join(
            edge_dfs[-1], ["a", "b"], "left_anti"
        )
        if dense_pairs.isEmpty():
            return edge_dfs
        resolution *= SUBCELL_SPLIT_FACTOR
        for index_col in ("patch_p", "patch_q"):
            dense_pairs = dense_pairs.withColumn(
                index_col,
                _explode_offsets(index_col, SUBCELL_SPLIT_FACTOR, subcell_offsets),
            )
        pairs = _join_subcell_pairs(
            dense_pairs, _summarise_subcells(locations, cell_size, resolution)
        )
