"""Small DataFrame helpers that control the physical plan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.text import string_array_literal
from lotwatch.session import as_table, materialize

PAIRS_PER_TASK = 2_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that stays parallel when ``rows`` is skewed on the join key.

    Adaptive query execution (AQE) splits a hot key across tasks, but only if both inputs come directly
    from a shuffle. An input that was just aggregated by the join key would keep its partitioning and
    prevent the split. Also joining on a hash of the key forces a separate shuffle on each side, and
    costs nothing when Spark finds one side small enough to broadcast.
    """
    key_hash = F.xxhash64(*on)
    joined = rows.withColumn("_spread", key_hash).join(
        lookup.withColumn("_spread", key_hash), [*on, "_spread"], how
    )
    return joined.drop("_spread")


def fan_out_join(rows: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform an inner equi-join that stays parallel when a join key has many rows on both sides.

    AQE detects skew from input size in bytes, so it misses keys with small inputs but very large
    outputs. These keys are found by counting rows, then salted in proportion to their output row count.
    """
    rows = materialize(rows)
    left_counts, right_counts = (
        side.groupBy(*on).agg(F.count("*").alias(name))
        for side, name in ((rows, "_left"), (lookup, "_right"))
    )
    num_salts = F.least(
        F.ceil(F.col("_left") / PAIRS_PER_TASK * F.col("_right")), F.col("_left")
    )
    hot_keys = (
        left_counts.join(right_counts.filter("_right > 1"), list(on))
        .select(*on, num_salts.alias("_salts"))
        .filter("_salts > 1")
    )
    if hot_keys.isEmpty():
        return skew_join(rows, lookup, on)

    hot_keys = as_table(hot_keys)
    num_salts = F.coalesce("_salts", F.lit(1))
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = skew_join(rows, hot_keys, on, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*rows.columns), num_salts)
    )
    replicated = skew_join(lookup, hot_keys, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted, replicated = (
        side.drop("_salts").repartition(num_partitions, *on, "_salt")
        for side in (salted, replicated)
    )
    return salted.join(replicated, [*on, "_salt"]).drop("_salt")


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how often it is referenced downstream.

    Catalyst inlines an ordinary column's expression into each filter on it, but does not inline generators.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def explode_by_conditions(
    df: DataFrame, tag_col: str, conditions: Mapping[int | str, Column]
) -> DataFrame:
    """Emit each row once per matching condition, with that condition's key in ``tag_col``.

    The conditions are also applied as one plain filter, which Spark pushes down to the scan.
    """
    filtered = df.filter(reduce(or_, conditions.values()))
    if len(conditions) == 1:
        return filtered.withColumn(tag_col, F.lit(*conditions))
    tags = F.array(*(F.when(condition, key) for key, condition in conditions.items()))
    return filtered.withColumn(tag_col, F.explode(tags)).filter(
        F.col(tag_col).isNotNull()
    )


def unpivot_columns(
    df: DataFrame,
    keep: Sequence[str],
    values: Mapping[str, Column],
    name: str,
    value: str,
) -> DataFrame:
    """Unpivot to one row per input row and entry of ``values``, with the entry's key in the ``name`` column."""
    wide = df.select(*keep, *(column.alias(key) for key, column in values.items()))
    return wide.unpivot(list(keep), list(values), name, value)


def create_names_df(df: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Create a DataFrame with one row per name, so a report keeps its fixed rows when its input is empty."""
    return df.sparkSession.range(1, numPartitions=1).select(
        F.explode(string_array_literal(names)).alias(column)
    )
