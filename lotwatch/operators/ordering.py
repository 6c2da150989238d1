"""Distributed ranks and running totals that avoid sorting a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.session import materialize


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Add per-group ``running_<column>`` and ``total_<column>`` for each of ``sum_columns``.

    The running total follows ``order`` and includes the current row. ``order`` must be unique within
    a group, which callers ensure by aggregating ties first.

    Rows are range-partitioned on the sort order, so a large group spans many tasks. Each partition
    computes a local running total and adds the sum of the preceding partitions as an offset. The
    partitions are materialized because their boundaries are sampled, and both branches of the plan
    must see the same ones.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id())
    )
    # Wrap the join key in a struct so that null group values still match.
    partitioned = partitioned.withColumn("_part", F.struct("_range", *by))

    # These windows process one aggregated row per partition rather than all of the group's rows.
    group_window = Window.partitionBy(*(f"_part.{column}" for column in by))
    preceding_window = group_window.orderBy("_part._range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("_part")
        .agg(*(F.sum(column).alias(column) for column in sum_columns))
        .select(
            "_part",
            F.struct(
                *(F.sum(c).over(preceding_window).alias(c) for c in sum_columns)
            ).alias("_before"),
            *(
                F.sum(column).over(group_window).alias(f"total_{column}")
                for column in sum_columns
            ),
        )
    )

    running_window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_names = {column: f"running_{column}" for column in sum_columns}
    return (
        partitioned.withColumns(
            {
                name: F.sum(column).over(running_window)
                for column, name in running_names.items()
            }
        )
        .join(offsets, "_part")
        .withColumns(
            {
                name: F.col(name) + F.zeroifnull(f"_before.{column}")
                for column, name in running_names.items()
            }
        )
        .drop("_range", "_part", "_before")
    )


def with_rank(
    df: DataFrame,
    rank_column: str,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size. ``order`` must be unique."""
    ranked = with_running_totals(df.withColumn("_one", F.lit(1)), by, order, ["_one"])
    return ranked.withColumnRenamed("running__one", rank_column).drop(
        "_one", "total__one"
    )


def top_k(
    df: DataFrame, k: int, rank_column: str, order: Sequence[Column | str]
) -> DataFrame:
    """Return the first ``k`` rows with a 1-based rank. Each task emits at most ``k`` rows."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(rank_column, F.row_number().over(Window.orderBy(*order)))
    )


def top_categories(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent non-null values as ``category``, ``row_count`` and ``category_rank``."""
    counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("category"))
        .agg(F.count("*").alias("row_count"))
    )
    return top_k(counts, k, "category_rank", [F.desc("row_count"), "category"])
