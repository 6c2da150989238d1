"""Exact and approximate quantiles for groups of any size.

Spark's built-in ``percentile`` collects a group's distinct values in a single task. This module ranks
them across tasks and selects only the two values adjacent to each quantile position.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.operators.ordering import with_running_totals

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}

# Maximum rank error of an approximate quantile, as a fraction of the row count.
SKETCH_RANK_ERROR = 0.0002


def value_distribution(
    df: DataFrame, value_column: str, by: Sequence[str] = (), sums: Sequence[str] = ()
) -> DataFrame:
    """Return ``rows``, ``running_rows`` and ``total_rows`` per group and distinct non-null value."""
    counts = (
        df.filter(F.col(value_column).isNotNull())
        .groupBy(*by, value_column)
        .agg(
            F.count("*").alias("rows"),
            *(F.sum(column).alias(column) for column in sums),
        )
    )
    return with_running_totals(counts, by, [value_column], ["rows"])


def value_at_position(
    value: Column, position: Column, count_column: str = "rows"
) -> Column:
    """Return an aggregate that selects ``value`` at a 0-based position in a sorted distribution."""
    running_count = F.col(f"running_{count_column}")
    return F.max(
        F.when(
            (running_count - F.col(count_column) <= position)
            & (position < running_count),
            value,
        )
    )


def quantile_position(q: float, count_column: str = "rows") -> Column:
    """Return the fractional 0-based position of quantile ``q`` in a sorted distribution."""
    return (F.col(f"total_{count_column}") - 1) * float(q)


def quantile(value_column: str, q: float, count_column: str = "rows") -> Column:
    """Return an aggregate for the linearly interpolated quantile ``q`` of a distribution (null if empty)."""
    position = quantile_position(q, count_column)
    lower = value_at_position(F.col(value_column), F.floor(position), count_column)
    upper = value_at_position(F.col(value_column), F.ceil(position), count_column)
    fraction = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def exact_quantiles(
    df: DataFrame,
    value_column: str,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
    sums: Sequence[str] = (),
) -> DataFrame:
    """Compute ``value_count``, ``mean`` and the named quantiles of the non-null values per group.

    The ``sums`` columns are summed over the same rows.
    """
    value_count = F.sum("rows")
    return (
        value_distribution(df, value_column, by, sums)
        .groupBy(*by)
        .agg(
            F.coalesce(value_count, F.lit(0)).alias("value_count"),
            (F.sum(F.col(value_column) * F.col("rows")) / value_count).alias("mean"),
            *(quantile(value_column, q).alias(name) for name, q in quantiles.items()),
            *(F.sum(column).alias(column) for column in sums),
        )
    )


def approx_quantiles(
    df: DataFrame,
    value_column: str,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the exact ``value_count`` and approximate quantiles per group, in one pass without sorting."""
    sketch = F.percentile_approx(
        value_column, list(quantiles.values()), round(1 / SKETCH_RANK_ERROR)
    )
    return df.groupBy(*by).agg(
        F.count(value_column).alias("value_count"),
        *(sketch[index].alias(name) for index, name in enumerate(quantiles)),
    )
