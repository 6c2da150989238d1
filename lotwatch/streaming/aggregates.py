"""Streaming features computed as running aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotwatch.features import distress, sales
from lotwatch.features.cohort import active_parcels
from lotwatch.features.columns import PIN
from lotwatch.operators.temporal import latest_per_key
from lotwatch.session import as_table
from lotwatch.sources.store import KeyedTable
from lotwatch.streaming.runner import StreamJob
from lotwatch.study import Study


def violation_stream(
    violations: DataFrame, parcels: DataFrame, folder: str, study: Study
) -> StreamJob:
    """Build a job that maintains violation counts per active parcel. The state is one row per address."""
    spark = parcels.sparkSession
    schema = "pin14 string, violation_count_5yr long, open_violation_count long, has_open_violation int"
    result = KeyedTable(spark, f"{folder}/result", schema)

    def upsert_batch(address_counts: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution for stateful micro-batches. Reading the updated
        # counts back in the main session lets the join split partitions for skewed addresses.
        updated_counts = as_table(address_counts, spark)
        result.upsert(
            distress.join_violations_to_parcels(
                updated_counts, active_parcels(parcels, study)
            ),
            batch_id,
        )

    return StreamJob(
        distress.count_violations_by_address(violations, study.alone),
        upsert_batch,
        result,
        folder,
    )


def latest_sale_stream(transfers: DataFrame, folder: str, study: Study) -> StreamJob:
    """Build a job that maintains each PIN's latest arm's-length sale. It is stateless, as upserts skip older sales."""
    schema = "pin14 string, sale_date date, sale_price double"
    result = KeyedTable(
        transfers.sparkSession, f"{folder}/result", schema, sales.DEDUP_ORDER_COLUMNS
    )

    def upsert_batch(batch_sales: DataFrame, batch_id: int) -> None:
        result.upsert(
            latest_per_key(batch_sales, PIN, sales.DEDUP_ORDER_COLUMNS), batch_id
        )

    return StreamJob(
        sales.arms_length_sales(transfers, study), upsert_batch, result, folder
    )
