"""Arm's-length sales, which reflect a parcel's market value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.features import codes
from lotwatch.features.columns import PIN
from lotwatch.operators.temporal import latest_as_of
from lotwatch.study import Study

# Keep the latest sale, breaking same-day ties by the highest price.
DEDUP_ORDER_COLUMNS = ("sale_date", "sale_price")


def arms_length_sales(sales: DataFrame, study: Study) -> DataFrame:
    """Return ``pin14``, ``sale_date`` and ``sale_price`` for dated transfers known to be market sales."""
    price = F.col("price_fullconsideration")
    return sales.filter(
        F.col("daterecorded").isNotNull()
        & (price > study.min_sale_price)
        & ~F.isnan(price)
        & ~F.col("line5_instrumenttype").isin(*codes.NON_MARKET_DEEDS)
        & ~F.col("sale_filter_ptax_flag")
    ).select(PIN, F.col("daterecorded").alias("sale_date"), price.alias("sale_price"))


def latest_sale(sales: DataFrame, study: Study) -> DataFrame:
    """Return the latest market sale for each PIN as of each snapshot year."""
    cutoffs = {year: window.end for year, window in study.history.items()}
    latest = latest_as_of(
        arms_length_sales(sales, study), PIN, DEDUP_ORDER_COLUMNS, cutoffs
    )
    return latest.withColumn("sale_year", F.year("sale_date"))
