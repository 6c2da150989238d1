"""Features from the assessor's building characteristics, where numeric fields are stored as strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.features.columns import PIN
from lotwatch.functions.numbers import parse_number
from lotwatch.operators.temporal import SNAPSHOT_YEAR, latest_as_of
from lotwatch.study import Study

MEASURE_COLUMNS = ("char_yrblt", "char_bldg_sf", "char_land_sf")


def coerce_numeric(
    df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Parse string columns as numbers and add ``unreadable_count``, the number of values that became null."""
    non_null_count = sum(F.col(column).isNotNull().cast("int") for column in columns)
    return (
        df.withColumn("_filled_before", non_null_count)
        .withColumns({column: parse_number(F.col(column)) for column in columns})
        .withColumn("unreadable_count", F.col("_filled_before") - non_null_count)
        .drop("_filled_before")
    )


def building_snapshot(characteristics: DataFrame, study: Study) -> DataFrame:
    """Return the latest record and building age per PIN as of each snapshot year.

    Ties within a year are broken by the highest measure values. A future year built yields a negative age.
    """
    records = coerce_numeric(characteristics).withColumnsRenamed(
        {"pin": PIN, "year": "record_year"}
    )
    order_cols = ("record_year", *MEASURE_COLUMNS, "char_ext_wall")
    year_built = F.col("char_yrblt")
    return latest_as_of(
        records, PIN, order_cols, {year: year for year in study.years}
    ).withColumn(
        "building_age", F.when(year_built > 0, F.col(SNAPSHOT_YEAR) - year_built)
    )
