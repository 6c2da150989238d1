"""Property distress features: code violations, registered vacancy and tax sale forfeiture."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.features import codes
from lotwatch.features.columns import PIN
from lotwatch.functions.text import address_key
from lotwatch.operators.frames import skew_join, union_all
from lotwatch.operators.temporal import SNAPSHOT_YEAR, events_in_window
from lotwatch.study import Study


def count_violations_by_address(violations: DataFrame, study: Study) -> DataFrame:
    """Count total and open violations in the lookback window per address and snapshot year. Supports streaming.

    Duplicate rows are counted separately because one inspection can find several violations.
    """
    return (
        events_in_window(violations, "violation_date", study.lookback)
        .filter(F.col("address").isNotNull())
        .groupBy(SNAPSHOT_YEAR, address_key("address").alias("address_key"))
        .agg(
            F.count("*").alias("violation_count_5yr"),
            F.count_if(F.col("violation_status") == codes.OPEN_VIOLATION).alias(
                "open_violation_count"
            ),
        )
    )


def join_violations_to_parcels(
    address_counts: DataFrame, parcels: DataFrame
) -> DataFrame:
    """Join violation counts to parcels by address. Parcels sharing an address each get the full counts."""
    addresses = parcels.select(PIN, address_key("address").alias("address_key"))
    return skew_join(addresses, address_counts, ["address_key"]).select(
        PIN,
        SNAPSHOT_YEAR,
        "violation_count_5yr",
        "open_violation_count",
        (F.col("open_violation_count") > 0).cast("int").alias("has_open_violation"),
    )


def violation_features(
    violations: DataFrame, parcels: DataFrame, study: Study
) -> DataFrame:
    """Return violation features per parcel and snapshot year, matched by address.

    Aggregating before the join avoids row explosion at addresses with many violations and units.
    """
    return join_violations_to_parcels(
        count_violations_by_address(violations, study), parcels
    )


def vacancy_flags(registry: DataFrame) -> DataFrame:
    """Return an ``is_vacant`` flag for each vacant building registry entry that has a PIN."""
    return registry.filter(F.col(PIN) != "").select(PIN, F.lit(1).alias("is_vacant"))


def tax_sale_flags(tax_sales: DataFrame) -> DataFrame:
    """Return an ``in_tax_sale`` flag for each forfeiture that has a PIN."""
    forfeited = tax_sales.filter(
        F.col(PIN).isNotNull() & (F.col("status") == codes.FORFEITED)
    )
    return forfeited.select(PIN, F.lit(1).alias("in_tax_sale"))


def registry_flags(registry: DataFrame, tax_sales: DataFrame) -> DataFrame:
    """Return one row per PIN that is vacant, forfeited or both, with both flags as 1 or 0."""
    flags = union_all([vacancy_flags(registry), tax_sale_flags(tax_sales)]).fillna(0)
    return flags.groupBy(PIN).agg(
        F.max("is_vacant").alias("is_vacant"), F.max("in_tax_sale").alias("in_tax_sale")
    )
