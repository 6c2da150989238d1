"""Nearby demolition and construction counts from a stream of permits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.features.cohort import active_parcels
from lotwatch.features.columns import PIN
from lotwatch.features.linkage import PERMIT_NUMBER, POINT_COLUMN
from lotwatch.features.nearby import (
    COUNT_COLUMNS,
    CONSTRUCTION_COUNT,
    DEMOLITION_COUNT,
    count_permits_near_parcels,
    recent_permits,
)
from lotwatch.functions.geometry import has_valid_coordinates
from lotwatch.operators.spatial import prefilter_nearby_shapes
from lotwatch.session import as_table
from lotwatch.sources.store import BatchLog, KeyedTable
from lotwatch.streaming.runner import StreamJob
from lotwatch.study import Study


def nearby_permit_stream(
    permits: DataFrame, parcels: DataFrame, folder: str, study: Study
) -> StreamJob:
    """Build a job that maintains counts of distinct permits near each active parcel.

    An amendment may add a point to a permit, which must count only for parcels outside the radius of
    its earlier points. All points are therefore logged, and each batch applies a delta: its permits'
    counts over all their points, minus their counts over points from earlier batches.
    """
    spark = permits.sparkSession
    point_log = BatchLog(spark, f"{folder}/points", [PERMIT_NUMBER])
    result = KeyedTable(
        spark,
        f"{folder}/result",
        f"pin14 string, {DEMOLITION_COUNT} long, {CONSTRUCTION_COUNT} long",
    )
    active = active_parcels(parcels, study).select(PIN, "geom_2025")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_points = point_log.append(
            batch_id,
            batch_df.distinct().withColumn("batch", F.lit(batch_id).cast("long")),
        )
        permit_points = new_points
        candidate_parcels = active
        if batch_id > 0:
            permit_points = as_table(point_log.seek(new_points))
            candidate_parcels = as_table(
                prefilter_nearby_shapes(
                    new_points, POINT_COLUMN, active, "geom_2025", study.radius_ft
                )
            )

        signs = F.when(F.col("batch") < batch_id, F.lit([1, -1])).otherwise(F.lit([1]))
        counts_by_sign = count_permits_near_parcels(
            permit_points.withColumn("sign", F.explode(signs)),
            candidate_parcels,
            study.radius_ft,
            by="sign",
        )
        deltas = as_table(
            counts_by_sign.groupBy(PIN)
            .agg(
                *(
                    F.sum(F.col(name) * F.col("sign")).alias(f"more_{name}")
                    for name in COUNT_COLUMNS
                )
            )
            .filter(F.greatest(*(f"more_{name}" for name in COUNT_COLUMNS)) > 0)
        )
        totals = {
            name: F.zeroifnull(name) + F.col(f"more_{name}") for name in COUNT_COLUMNS
        }
        result.upsert(
            deltas.join(
                result.read(before=batch_id, keys=deltas), PIN, "left"
            ).withColumns(totals),
            batch_id,
        )

    valid_permits = recent_permits(permits, study.alone).filter(
        F.col(PERMIT_NUMBER).isNotNull() & has_valid_coordinates(POINT_COLUMN)
    )
    return StreamJob(
        valid_permits.select(PERMIT_NUMBER, "_permit_type", POINT_COLUMN),
        upsert_batch,
        result,
        folder,
    )
