"""Exact and approximate counts of distinct events within a distance of each shape."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.functions import geometry
from lotwatch.operators.frames import skew_join, explode_by_conditions, union_all
from lotwatch.operators.grid import (
    BBOX_COLUMNS,
    WITHIN_GRID_BOUNDS,
    get_passthrough_columns,
    with_bbox,
)
from lotwatch.operators.spatial import within_distance_join
from lotwatch.session import materialize

# Grid spacing for estimates, as fractions of the error tolerance. Extra grid rows add work; extra columns do not.
ROW_SPACING = 0.75
COLUMN_SPACING = 0.1

# Each grid row is split into buckets of this many columns to bound the size of window partitions.
COLUMNS_PER_BUCKET = 1024


def filter_located_events(events: DataFrame, key: str, point: str) -> DataFrame:
    return events.filter(F.col(key).isNotNull() & geometry.has_valid_coordinates(point))


def count_within(
    events: DataFrame,
    key: str,
    point: str,
    shapes: DataFrame,
    shape: str,
    max_ft: float,
    conditions: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the distinct event keys within ``max_ft``, per shape and ``by`` group.

    ``conditions`` maps each output count column to its row filter. An event may have multiple rows and
    points, and is counted once if any is in range. Shapes with no events in range are omitted.

    Events are pre-aggregated per point, so a point with a million events costs no more to join than a
    point with one. A multi-point event uses its most frequent point across all events as its anchor.
    Its other points count only for shapes that are out of range of the anchor.
    """
    event_keys = [*by, "_count", key]
    event_points = materialize(
        explode_by_conditions(
            filter_located_events(events, key, point), "_count", conditions
        )
        .select(*event_keys, point)
        .distinct()
    )
    x, y = F.col(f"{point}.x"), F.col(f"{point}.y")
    event_stats = (
        skew_join(
            event_points,
            event_points.groupBy(point).agg(F.count("*").alias("_crowd")),
            [point],
        )
        .groupBy(*event_keys)
        .agg(
            F.count("*").alias("_points"),
            F.max(F.struct("_crowd", point))[point].alias("_anchor"),
            F.struct(
                F.bit_xor(F.xxhash64(x, y)), F.bit_xor(F.xxhash64(F.lit(1), y, x))
            ).alias("_point_set"),
        )
    )
    is_anchor = F.col(point).eqNullSafe(F.col("_anchor"))
    point_counts = (
        skew_join(event_points, event_stats.filter("_points > 1"), event_keys, "left")
        # Deduplicating by point set is only needed when multiple non-anchor points could match the same shape.
        .withColumns(
            {
                "_at_anchor": is_anchor,
                "_point_set": F.when(
                    ~is_anchor & (F.col("_points") > 2), F.col("_point_set")
                ),
            }
        )
        .groupBy(*by, point, "_anchor", "_at_anchor", "_point_set")
        .agg(*(F.count_if(F.col("_count") == name).alias(name) for name in conditions))
    )
    # Each row fans out to hundreds of shapes, so repartition for parallelism even if the input is small.
    point_counts = point_counts.repartition(
        events.sparkSession.sparkContext.defaultParallelism,
        point,
        "_anchor",
        "_point_set",
    )

    def deduplicate_count(name: str) -> Column:
        return (
            F.when(F.col("_point_set").isNull(), F.sum(name))
            .otherwise(F.max(name))
            .alias(name)
        )

    def prefer_anchor_count(name: str) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("_at_anchor"), F.col(name))), F.sum(name)
        ).alias(name)

    group_keys = [*get_passthrough_columns(shapes, shape), *by]
    return (
        within_distance_join(point_counts, point, shapes, shape, max_ft)
        .groupBy(*group_keys, "_anchor", "_at_anchor", "_point_set")
        .agg(*map(deduplicate_count, conditions))
        .groupBy(*group_keys, "_anchor")
        .agg(*map(prefer_anchor_count, conditions))
        .groupBy(*group_keys)
        .agg(*(F.sum(name).alias(name) for name in conditions))
    )


def estimate_count_within(
    events: DataFrame,
    key: str,
    point: str,
    shapes: DataFrame,
    shape: str,
    max_ft: float,
    tolerance_ft: float,
) -> DataFrame:
    """Return an ``estimate`` per shape, bounded by its exact counts at ``max_ft`` +/- ``tolerance_ft``.

    A shape entirely within the tolerance of a grid node uses that node's count, which avoids generating
    point-shape pairs. Larger shapes are counted exactly. Shapes with an estimate of 0 are omitted.
    """
    passthrough_columns = [column for column in shapes.columns if column != shape]
    row_ft = ROW_SPACING * tolerance_ft
    column_ft = COLUMN_SPACING * tolerance_ft
    west, south, east, north = map(F.col, BBOX_COLUMNS)
    x = F.col("_column") * column_ft
    y = F.col("_row") * row_ft
    max_corner_distance = F.hypot(
        F.greatest(x - west, east - x), F.greatest(y - south, north - y)
    )
    is_small = (max_corner_distance < tolerance_ft) & F.expr(WITHIN_GRID_BOUNDS)
    snapped_shapes = with_bbox(shapes, shape).withColumns(
        {
            "_row": F.floor((south + north) / 2 / row_ft + 0.5),
            "_column": F.floor((west + east) / 2 / column_ft + 0.5),
        }
    )

    node_keys = ["_row", "_stretch", "_column"]
    nodes = (
        snapped_shapes.filter(is_small)
        .withColumn("_stretch", _column_bucket("_column"))
        .select(*passthrough_columns, *node_keys)
    )
    # Events outside the grid bounds are out of range of every node.
    in_bounds = (
        F.greatest(F.abs(f"{point}.x"), F.abs(f"{point}.y")) < geometry.MAX_GRID_INDEX
    )
    intervals = _build_coverage_intervals(
        filter_located_events(events, key, point).filter(in_bounds),
        key,
        point,
        max_ft,
        row_ft,
        column_ft,
    )
    estimates = skew_join(
        nodes, _count_covering_intervals(intervals, nodes.select(*node_keys)), node_keys
    ).drop(*node_keys)

    large_shapes = snapped_shapes.filter(~is_small).select(*shapes.columns)
    if large_shapes.isEmpty():
        return estimates
    return union_all(
        [
            estimates,
            count_within(
                events,
                key,
                point,
                large_shapes,
                shape,
                max_ft,
                {"estimate": F.lit(True)},
            ),
        ]
    )


def _column_bucket(column: str) -> Column:
    return F.floor(F.col(column) / COLUMNS_PER_BUCKET)


def _build_coverage_intervals(
    events: DataFrame,
    key: str,
    point: str,
    max_ft: float,
    row_ft: float,
    column_ft: float,
) -> DataFrame:
    """Return disjoint ``[_first, _last]`` intervals of the nodes within ``max_ft``, per event and grid row."""
    x, y = F.col("_x"), F.col("_y")
    half_width = F.sqrt(max_ft**2 - (F.col("_row") * row_ft - y) ** 2)
    first = F.col("_first")
    last = F.col("_last")
    bucket_start = F.col("_stretch") * COLUMNS_PER_BUCKET
    event_window = Window.partitionBy(key, "_row", "_stretch").orderBy(first, last)
    preceding_window = event_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        events.select(
            key, F.col(f"{point}.x").alias("_x"), F.col(f"{point}.y").alias("_y")
        )
        .withColumn(
            "_row",
            F.explode(
                F.sequence(
                    F.floor((y - max_ft) / row_ft), F.ceil((y + max_ft) / row_ft)
                )
            ),
        )
        .filter(F.abs(F.col("_row") * row_ft - y) <= max_ft)
        .withColumns(
            {
                "_first": F.ceil((x - half_width) / column_ft),
                "_last": F.floor((x + half_width) / column_ft),
            }
        )
        .withColumn(
            "_stretch",
            F.explode(F.sequence(_column_bucket("_first"), _column_bucket("_last"))),
        )
        .select(
            key,
            "_row",
            "_stretch",
            F.greatest(first, bucket_start).alias("_first"),
            F.least(last, bucket_start + COLUMNS_PER_BUCKET - 1).alias("_last"),
        )
        .distinct()
        .withColumn("_first", F.greatest(first, F.max(last).over(preceding_window) + 1))
        .filter(first <= last)
    )


def _count_covering_intervals(intervals: DataFrame, nodes: DataFrame) -> DataFrame:
    """Count the intervals covering each node with a running sum over endpoints. Uncovered nodes are omitted."""
    endpoints = intervals.selectExpr(
        "_row", "_stretch", "stack(2, _first, 1, _last + 1, -1) AS (_column, _change)"
    )
    sweep_window = Window.partitionBy("_row", "_stretch").orderBy("_column")
    return (
        union_all([endpoints, nodes.withColumn("_wanted", F.lit(True))])
        .groupBy(*nodes.columns)
        .agg(F.sum("_change").alias("_change"), F.bool_or("_wanted").alias("_wanted"))
        .withColumn("estimate", F.sum("_change").over(sweep_window))
        .filter("_wanted AND estimate > 0")
        .select(*nodes.columns, "estimate")
    )
