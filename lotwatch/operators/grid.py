"""Grid index that turns a spatial join into an equi-join.

Each shape is indexed by the grid cells within the search distance, and each point joins on its own
cell, so no pair is produced twice. Three optimizations keep the cost proportional to the output size:

* The grid has multiple levels, each four times as coarse as the previous one. Shapes are assigned a
  level by size, so a lot and a township in the same table both cover a bounded number of cells.
* A bounding box filter in the join discards most candidate pairs before any edge is tested.
* Each cell stores only the edges relevant to its points. It stores none if the bounding box test is
  sufficient, because the shape is a rectangle or fully contains the cell.

The memory footprint of each level is estimated first. Levels that fit under the session's broadcast
threshold are broadcast, so a few very large shapes do not multiply the shuffle volume. The remaining
levels shuffle both sides by cell and rely on adaptive query execution to split skewed partitions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions import geometry
from lotwatch.operators.frames import union_all, with_column_once
from lotwatch.session import broadcast_threshold

# The finest level is sized for lots. A larger search distance increases the cell size.
LOT_CELL_FT = 128.0
MIN_CELLS_ACROSS = 8
MAX_LEVELS = 25

# Up to this many edges, testing them all is cheaper than pruning them per cell.
EDGE_COUNT_THRESHOLD = 12

# Estimated in-memory sizes of a cell row and an edge. The compression ratio is needed because
# Spark's broadcast threshold is meant for compressed bytes.
CELL_BYTES = 128
EDGE_BYTES = 48
COMPRESSION_RATIO = 6

# Working columns are scalars, because Spark mis-prunes struct fields that pass through generators.
BBOX_COLUMNS = ("_west", "_south", "_east", "_north")
WORKING_COLUMNS = (*BBOX_COLUMNS, "_x", "_y", "_edges")

_GAP_X = "greatest(_west - _x, _x - _east, 0D)"
_GAP_Y = "greatest(_south - _y, _y - _north, 0D)"
BBOX_DISTANCE = f"sqrt({_GAP_X} * {_GAP_X} + {_GAP_Y} * {_GAP_Y})"

# The outermost cells are unbounded, so edge pruning is disabled for shapes near them.
WITHIN_GRID_BOUNDS = (
    f"greatest(-_west, -_south, _east, _north) < {geometry.MAX_GRID_INDEX / 2}D"
)


def is_prepared(shapes: DataFrame) -> bool:
    """Return whether ``with_bbox`` was applied. If so, joins skip it and assume the shapes are deduplicated."""
    return "_rectangle" in shapes.columns


def get_passthrough_columns(shapes: DataFrame, shape: str) -> list[str]:
    """Return the columns of ``shapes`` that are passed through to the join output."""
    return [
        name
        for name in shapes.columns
        if name not in (shape, *BBOX_COLUMNS, "_vertex_count", "_rectangle")
    ]


def with_bbox(df: DataFrame, shape: str) -> DataFrame:
    """Add ``BBOX_COLUMNS``, ``_vertex_count`` and ``_rectangle`` (whether the shape equals its bounding box).

    Shapes without a finite bounding box are dropped.
    """
    first = "get(_vertices, 0)"
    opposite = "get(_vertices, 2)"
    corners = f"""array({first}, struct({first}.x AS x, {opposite}.y AS y), {opposite},
                        struct({opposite}.x AS x, {first}.y AS y), {first})"""
    return (
        with_column_once(df, "_vertices", geometry.get_vertices(shape))
        .selectExpr(
            "* EXCEPT (_vertices)",
            f"""inline(array(struct(
                array_min(_vertices.x) AS _west, array_min(_vertices.y) AS _south,
                array_max(_vertices.x) AS _east, array_max(_vertices.y) AS _north,
                size(_vertices) AS _vertex_count,
                {corners} IN (_vertices, reverse(_vertices)) AS _rectangle)))""",
        )
        .filter(" AND ".join(map(geometry.is_finite, BBOX_COLUMNS)))
    )


def find_candidate_pairs(
    points: DataFrame,
    point: str,
    shapes: DataFrame,
    shape: str,
    max_ft: float,
    cell_ft: float,
) -> DataFrame:
    """Return the pairs whose point is within ``max_ft`` of the shape's bounding box.

    ``WORKING_COLUMNS`` hold the bounding box, the point's coordinates and the edges needed for the
    exact test. The edges are null if the bounding box test is sufficient.
    """
    if max_ft < 0 or cell_ft <= 0:
        raise ValueError(
            "The distance must not be negative and the cell size must be positive."
        )
    # Round up to a power of two so that dividing a coordinate by the cell size is exact.
    min_cell_size = 2 ** math.ceil(math.log2(max(cell_ft, 2 * max_ft, 1)))
    buffer = f"{float(max_ft)}D"

    cells = _explode_cells(
        _with_grid_extent(
            shapes if is_prepared(shapes) else shapes.distinct(),
            shape,
            min_cell_size,
            buffer,
        ),
        shape,
        buffer,
    )
    valid_points = points.filter(geometry.has_valid_coordinates(point)).selectExpr(
        "*", f"{point}.x AS _x", f"{point}.y AS _y"
    )
    join_keys = ["_size", "_row", "_column"]

    def join_levels(strategy: str, cell_sizes: list[int]) -> DataFrame:
        probes = valid_points.withColumn(
            "_size", F.explode(F.lit(cell_sizes).cast("array<long>"))
        )
        probes = probes.selectExpr(
            "*", f"{_cell_index('_y')} AS _row", f"{_cell_index('_x')} AS _column"
        )
        return probes.join(
            cells.filter(F.col("_size").isin(cell_sizes)).hint(strategy), join_keys
        )

    strategies = _choose_join_strategies(shapes, shape, min_cell_size, buffer) or {
        "broadcast": [min_cell_size]
    }
    pairs = union_all(
        join_levels(strategy, cell_sizes) for strategy, cell_sizes in strategies.items()
    )
    return pairs.filter(f"{BBOX_DISTANCE} <= {buffer}").drop(*join_keys)


def _cell_index(coordinate: str) -> str:
    return geometry.cell_number(coordinate, "_size")


def _with_grid_extent(
    shapes: DataFrame, shape: str, min_cell_size: int, buffer: str
) -> DataFrame:
    """Add the bounding box, the cell ``_size``, and the ``_rows`` and ``_columns`` the buffered box spans.

    Shapes with more vertices use a finer grid.
    """
    cells_across = f"greatest({MIN_CELLS_ACROSS}, sqrt(_vertex_count))"
    extent = f"least(greatest(_east - _west, _north - _south), {2 * geometry.MAX_GRID_INDEX}D)"
    level = f"least(ceil(log(4, greatest({extent} / ({cells_across} * {min_cell_size}), 1D))), {MAX_LEVELS - 1})"
    return (shapes if is_prepared(shapes) else with_bbox(shapes, shape)).selectExpr(
        "*",
        f"shiftleft({min_cell_size}L, 2 * int({level})) AS _size",
        f"sequence({_cell_index(f'_south - {buffer}')}, {_cell_index(f'_north + {buffer}')}) AS _rows",
        f"sequence({_cell_index(f'_west - {buffer}')}, {_cell_index(f'_east + {buffer}')}) AS _columns",
    )


def _choose_join_strategies(
    shapes: DataFrame, shape: str, min_cell_size: int, buffer: str
) -> dict[str, list[int]]:
    """Group the cell sizes in use (at most ``MAX_LEVELS``) by join hint, based on estimated memory."""
    # Upper bound: a cell stores the edges that overlap its grid row, or a few that were not worth pruning.
    rows_spanned = f"{_cell_index(f'greatest(e.y1, e.y2) + {buffer}')} + {_cell_index(f'{buffer} - least(e.y1, e.y2)')} + 2"
    row_edge_count = f"coalesce(aggregate(_edges, 0D, (sum, e) -> sum + coalesce({rows_spanned}, 0)), 0)"
    unpruned_edge_count = f"if(_rectangle, 0, if({WITHIN_GRID_BOUNDS}, least(_vertex_count, {EDGE_COUNT_THRESHOLD}), _vertex_count))"
    passthrough_bytes = "".join(
        f" + zeroifnull(octet_length(string(`{name}`)))"
        for name in get_passthrough_columns(shapes, shape)
    )
    bytes_per_cell = (
        f"({CELL_BYTES}D + {unpruned_edge_count} * {EDGE_BYTES}{passthrough_bytes})"
    )
    level_estimates = (
        _with_grid_extent(shapes, shape, min_cell_size, buffer)
        .withColumn(
            "_edges",
            F.when(
                F.col("_vertex_count") > EDGE_COUNT_THRESHOLD, geometry.get_edges(shape)
            ),
        )
        .groupBy("_size")
        .agg(
            F.expr(
                f"sum(size(_columns) * (size(_rows) * {bytes_per_cell} + {row_edge_count} * {EDGE_BYTES}))"
            )
        )
        .collect()
    )

    broadcast_budget = COMPRESSION_RATIO * broadcast_threshold(shapes.sparkSession)
    strategies: dict[str, list[int]] = {}
    for cell_size, estimated_bytes in sorted(
        level_estimates, key=lambda level: level[1]
    ):
        broadcast_budget -= estimated_bytes
        strategies.setdefault(
            "broadcast" if broadcast_budget >= 0 else "merge", []
        ).append(cell_size)
    return strategies


def _explode_cells(shapes: DataFrame, shape: str, buffer: str) -> DataFrame:
    """Explode each shape into one row per nearby cell. ``_edges`` is null if the bounding box is sufficient."""

    def prune_edges(predicate: str) -> Column:
        return F.expr(
            f"if(size(_edges) > {EDGE_COUNT_THRESHOLD} AND {WITHIN_GRID_BOUNDS}, filter(_edges, e -> {predicate}), _edges)"
        )

    overlaps_row = f"""greatest(e.y1, e.y2) + {buffer} >= _row * _size
                     AND least(e.y1, e.y2) - {buffer} <= (_row + 1) * _size"""
    not_west_of_cell = f"greatest(e.x1, e.x2) + {buffer} >= _column * _size"
    all_east_of_cell = (
        f"forall(_edges, e -> least(e.x1, e.x2) - {buffer} > (_column + 1) * _size)"
    )
    centre_location = geometry.locate_point(
        "_edges", "((_column + 0.5D) * _size)", "((_row + 0.5D) * _size)"
    )

    cells = (
        shapes.withColumn(
            "_edges", F.when(~F.col("_rectangle"), geometry.get_edges(shape))
        )
        .selectExpr(
            f"* EXCEPT ({shape}, _rectangle, _vertex_count, _rows)",
            "explode_outer(_rows) AS _row",
        )
        .withColumn("_edges", prune_edges(overlaps_row))
        .selectExpr("* EXCEPT (_columns)", "explode_outer(_columns) AS _column")
        .withColumn("_edges", prune_edges(not_west_of_cell))
    )
    # A cell with no nearby edge is entirely inside or outside the shape, so testing its centre is enough.
    cell_location = F.when(
        F.expr(f"{WITHIN_GRID_BOUNDS} AND {all_east_of_cell}"), centre_location
    ).otherwise(geometry.ON_BOUNDARY)
    return (
        with_column_once(cells, "_place", cell_location)
        .filter(f"_place != {geometry.OUTSIDE}")
        .selectExpr(
            "* EXCEPT (_edges, _place)",
            f"if(_place = {geometry.INSIDE}, NULL, _edges) AS _edges",
        )
    )
