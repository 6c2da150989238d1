"""Hilbert curve sharding over several metadata columns, using only DataFrame functions.

Rows that are close on the curve are close in every dimension, so each file covers a small bounding box
and a filter on any of the columns can skip most files using Parquet statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.llm.tables import materialize
from lotwatch.operators.ordering import with_running_totals

BITS_PER_DIMENSION = 8


def hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    tie_breakers: Sequence[str] = ("doc_id",),
    weight: str | None = None,
    bits: int = BITS_PER_DIMENSION,
) -> DataFrame:
    """Add each row's ``curve_index``, zero-based ``shard`` and contiguous zero-based ``slot`` within the shard.

    Rows are sorted by curve index, then by ``tie_breakers``, and split into shards whose row counts
    differ by at most one. If ``weight`` names a column, such as a size in bytes, each shard's total
    instead differs from the mean by at most the largest weight; null and negative weights count as 0.

    Nulls sort first in each dimension. A skewed cell is split like any other range of the curve, so it
    can span several tasks and shards. Duplicate rows get adjacent slots, and some shards are empty if
    there are too few rows. Input columns with the same names as the three new columns are replaced.
    """
    if (
        num_shards < 1
        or not dimensions
        or not 1 <= bits <= min(12, 62 // len(dimensions))
    ):
        raise ValueError(
            "Sharding needs a shard, a dimension, and 1 to 12 bits per dimension but at most 62 in all."
        )
    # Nest the input columns in a struct to avoid name collisions with temporary columns.
    nested_df = df.select(F.struct("*").alias("row"))
    dimension_cols = [F.col("row")[name] for name in dimensions]
    coords = [
        _bucketize(column, *buckets)
        for column, buckets in zip(
            dimension_cols, _quantile_boundaries(nested_df, dimension_cols, bits)
        )
    ]
    indexed_df = with_hilbert_index(
        nested_df.withColumn("cell", F.array(*coords)), "cell", len(dimensions), bits
    )

    sort_cols = [F.col("curve_index"), *(F.col("row")[name] for name in tie_breakers)]
    row_weight = (
        F.lit(1)
        if weight is None
        else F.greatest(F.col("row")[weight].cast("long"), F.lit(0))
    )
    partitioned_df = materialize(
        indexed_df.select("row", "curve_index")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {
                "part": F.spark_partition_id(),
                "serial": F.monotonically_increasing_id(),
                "amount": row_weight,
            }
        )
    )

    # Collect one summary row per partition to compute each partition's global offset.
    partition_stats = sorted(
        partitioned_df.groupBy("part")
        .agg(F.min("serial"), F.count("*"), F.sum("amount"))
        .collect()
    )
    partition_ids, first_row_ids, row_counts, partition_weights = zip(
        *partition_stats or [(0, 0, 0, 0)]
    )
    position = (
        F.col("serial")
        - _lookup_by_partition(partition_ids, first_row_ids)
        + _lookup_by_partition(partition_ids, [0, *accumulate(row_counts)])
    )
    if weight is None or not sum(partition_weights):
        boundaries = [
            -(-shard * sum(row_counts) // num_shards) for shard in range(num_shards)
        ]
    else:
        weight_offset = _lookup_by_partition(
            partition_ids, [0, *accumulate(partition_weights)]
        )
        boundaries = _weighted_shard_boundaries(
            partitioned_df,
            position,
            weight_offset,
            sum(partition_weights),
            sum(row_counts),
            num_shards,
        )

    shard = _bucketize(position, boundaries, range(num_shards))
    new_cols = {
        "curve_index": F.col("curve_index"),
        "shard": shard.cast("int"),
        "slot": position - _long_array_literal(boundaries)[shard.cast("int")],
    }
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in new_cols
    ]
    return partitioned_df.withColumns(new_cols).select(*passthrough_cols, *new_cols)


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 1_000_000
) -> None:
    """Write ``hilbert_shards`` output to a new Parquet directory, partitioned by shard and sorted in curve order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def with_hilbert_index(
    df: DataFrame, coords_col: str, num_dimensions: int, bits: int
) -> DataFrame:
    """Add the ``curve_index`` of an array column of coordinates (Skilling, "Programming the Hilbert curve", 2004)."""

    def invert_or_swap_bits(axes: Column, step: Column) -> Column:
        """Invert axis 0's lower bits if ``step.bit`` is set in ``step.axis``; otherwise swap them with that axis's."""
        low_mask = step.bit - 1
        swap_mask = F.when(
            axes[step.axis].bitwiseAND(step.bit) == 0,
            axes[0].bitwiseXOR(axes[step.axis]).bitwiseAND(low_mask),
        )
        xor_masks = [
            F.coalesce(swap_mask, low_mask),
            *(
                F.zeroifnull(F.when(step.axis == a, swap_mask))
                for a in range(1, num_dimensions)
            ),
        ]
        return F.array(
            *(axes[axis].bitwiseXOR(mask) for axis, mask in enumerate(xor_masks))
        )

    steps = [
        f"named_struct('bit', {1 << b}L, 'axis', {a})"
        for b in reversed(range(bits))
        for a in range(num_dimensions)
    ]

    def interleave_bits(axes: Column) -> Column:
        return sum(
            F.shiftleft(
                F.shiftright(axes[axis], bit).bitwiseAND(1),
                bit * num_dimensions + num_dimensions - 1 - axis,
            )
            for bit in range(bits)
            for axis in range(num_dimensions)
        )

    gray_code = F.aggregate(
        F.expr(f"array({', '.join(steps)})"),
        F.col(coords_col).cast("array<long>"),
        invert_or_swap_bits,
        interleave_bits,
    )
    index = F.col("curve_index")
    return reduce(
        lambda acc, shift: acc.withColumn(
            "curve_index", index.bitwiseXOR(F.shiftright(index, shift))
        ),
        (1, 2, 4, 8, 16, 32),
        df.withColumn("curve_index", gray_code),
    )


def _quantile_boundaries(
    nested_df: DataFrame, dimension_cols: Sequence[Column], bits: int
) -> list[tuple[list, list[int]]]:
    """Return the lower bounds and ids of the non-empty quantile buckets in each dimension.

    A value's bucket is its exact mid-rank among all rows, scaled to ``bits``. This works for any
    orderable type and spreads skewed columns over the axis. At most ``2 ** bits`` values per
    dimension are collected to the driver.
    """
    names = [f"value{axis}" for axis in range(len(dimension_cols))]
    exploded_df = nested_df.select(
        F.explode(F.lit(list(range(len(dimension_cols))))).alias("axis"), "row"
    ).select(
        "axis",
        *(
            F.when(F.col("axis") == axis, column).alias(names[axis])
            for axis, column in enumerate(dimension_cols)
        ),
    )
    counts_df = materialize(
        exploded_df.groupBy("axis", *names).agg(F.count("*").alias("n"))
    )
    quantile = (F.col("running_n") - F.col("n") / 2) / F.col("total_n")
    boundary_rows = (
        with_running_totals(counts_df, ["axis"], names, ["n"])
        .groupBy("axis", F.floor(quantile * (1 << bits)).alias("cell"))
        .agg(*(F.min(name).alias(name) for name in names))
        .collect()
    )
    buckets_by_axis = [
        sorted((row.cell, row[name]) for row in boundary_rows if row[name] is not None)
        for name in names
    ]
    return [
        ([bound for _, bound in buckets], [bucket_id for bucket_id, _ in buckets])
        for buckets in buckets_by_axis
    ]


def _bucketize(
    value: Column, lower_bounds: Sequence, bucket_ids: Sequence[int]
) -> Column:
    """Binary search the ascending ``lower_bounds`` for the id of the bucket containing ``value``, or 0 if none."""
    if not lower_bounds:
        return F.lit(0).cast("long")
    bounds = F.lit(list(lower_bounds))
    strides = [1 << power for power in reversed(range(len(lower_bounds).bit_length()))]
    insertion_point = F.aggregate(
        F.lit(strides),
        F.lit(0),
        lambda n, stride: F.when(
            F.get(bounds, n + stride - 1) <= value, n + stride
        ).otherwise(n),
    )
    return _long_array_literal([0, *bucket_ids])[insertion_point]


def _long_array_literal(values: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def _lookup_by_partition(partition_ids: Sequence[int], values: Sequence[int]) -> Column:
    value_by_partition = dict(zip(partition_ids, values))
    return _long_array_literal(
        [value_by_partition.get(i, 0) for i in range(max(partition_ids) + 1)]
    )[F.col("part")]


def _weighted_shard_boundaries(
    partitioned_df: DataFrame,
    position: Column,
    weight_offset: Column,
    total_weight: int,
    num_rows: int,
    num_shards: int,
) -> list[int]:
    """Return each shard's start position, assigning rows by the midpoint of their cumulative weight range."""
    running_weight = F.sum("amount").over(Window.partitionBy("part").orderBy("serial"))
    shard = F.least(
        F.floor(
            (weight_offset + running_weight - F.col("amount") / 2)
            / total_weight
            * num_shards
        ),
        F.lit(num_shards - 1),
    )
    shard_starts = dict(
        partitioned_df.select(shard.alias("shard"), position.alias("at"))
        .groupBy("shard")
        .min("at")
        .collect()
    )
    return [
        min(
            (
                start
                for other_shard, start in shard_starts.items()
                if other_shard >= shard
            ),
            default=num_rows,
        )
        for shard in range(num_shards)
    ]
