"""Point-in-time snapshots of dated rows, computed for any number of windows in a single scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.operators.frames import explode_by_conditions
from lotwatch.study import DateRange

SNAPSHOT_YEAR = "snapshot_year"


def in_range(date_column: str, window: DateRange) -> Column:
    """Return a predicate for dates within the window, inclusive. Null dates never match."""
    if window.start is None:
        return F.col(date_column) <= F.lit(window.end)
    return F.col(date_column).between(F.lit(window.start), F.lit(window.end))


def events_in_window(
    events: DataFrame, date_column: str, windows: Mapping[int, DateRange]
) -> DataFrame:
    """Return the events in each snapshot year's window, tagged with ``snapshot_year``."""
    conditions = {
        year: in_range(date_column, window) for year, window in windows.items()
    }
    return explode_by_conditions(events, SNAPSHOT_YEAR, conditions)


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the latest record for each non-null key by the ``order`` columns, with nulls sorting lowest.

    Uses an aggregation instead of a window function, so each task shuffles only one row per key.
    Also supports streaming DataFrames.
    """
    latest = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(*order)).alias("row"))
    )
    return latest.select(key, "row.*")


def latest_as_of(
    df: DataFrame, key: str, order: Sequence[str], cutoffs: Mapping[int, int | date]
) -> DataFrame:
    """Return ``latest_per_key`` as of each snapshot year's cutoff.

    ``order`` starts with the time column; the other columns break ties. All values come from the
    latest record, even if they are null. Returns the key, ``snapshot_year`` and the ``order`` columns.
    """
    record_time = F.col(order[0])
    history = df.filter(
        F.col(key).isNotNull() & (record_time <= F.lit(max(cutoffs.values())))
    )
    snapshots = [
        F.struct(
            F.lit(year).alias(SNAPSHOT_YEAR),
            F.max(F.when(record_time <= F.lit(cutoff), F.struct(*order))).alias("row"),
        )
        for year, cutoff in cutoffs.items()
    ]
    return (
        history.groupBy(key)
        .agg(F.array(*snapshots).alias("views"))
        .select(key, F.inline("views"))
        .filter(F.col("row").isNotNull())
        .select(key, SNAPSHOT_YEAR, "row.*")
    )
