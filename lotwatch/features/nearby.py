"""Counts of demolition and construction permits near each parcel in the two years up to the snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.features import codes
from lotwatch.features.cohort import get_parcel_lots
from lotwatch.features.columns import PIN
from lotwatch.features.linkage import PERMIT_NUMBER, POINT_COLUMN, match_by_pin_list
from lotwatch.features.places import assign_area, centroids, join_points_to_areas
from lotwatch.operators.frames import skew_join
from lotwatch.operators.proximity import count_within, estimate_count_within
from lotwatch.operators.temporal import SNAPSHOT_YEAR, events_in_window
from lotwatch.study import Study

DEMOLITION_COUNT = "nearby_demo_count_2yr"
CONSTRUCTION_COUNT = "nearby_new_construction_count"

# Maps each count column to the permit type it counts.
PERMIT_TYPE_BY_COLUMN = {
    DEMOLITION_COUNT: codes.DEMOLITION,
    CONSTRUCTION_COUNT: codes.NEW_CONSTRUCTION,
}
COUNT_COLUMNS = tuple(PERMIT_TYPE_BY_COLUMN)


def recent_permits(
    permits: DataFrame, study: Study, count_cols: Sequence[str] = COUNT_COLUMNS
) -> DataFrame:
    """Return the permits in each snapshot year's two-year window, filtered to the types needed for ``count_cols``."""
    filtered_permits = permits.filter(
        F.col("_permit_type").isin([PERMIT_TYPE_BY_COLUMN[name] for name in count_cols])
    )
    return events_in_window(filtered_permits, "issue_date", study.last_two_years)


def count_permits_near_parcels(
    permits: DataFrame,
    parcels: DataFrame,
    radius_ft: float,
    count_cols: Sequence[str] = COUNT_COLUMNS,
    by: str = SNAPSHOT_YEAR,
) -> DataFrame:
    """Count the distinct ``recent_permits`` within ``radius_ft`` of each parcel's geometry, per value of ``by``.

    Counts include the parcel's own permits. Parcels with no nearby permits are omitted.
    """
    lots = get_parcel_lots(parcels)
    lot_counts = count_permits_near_lots(
        permits, lots.select("lot", "geom"), radius_ft, count_cols, by
    )
    return skew_join(lots.select(PIN, "lot"), lot_counts, ["lot"]).drop("lot")


def count_permits_near_lots(
    permits: DataFrame,
    lot_geometries: DataFrame,
    radius_ft: float,
    count_cols: Sequence[str],
    by: str = SNAPSHOT_YEAR,
) -> DataFrame:
    """Count nearby permits per ``lot`` using its ``geom``. See ``count_permits_near_parcels``."""
    type_filters = {
        name: F.col("_permit_type") == PERMIT_TYPE_BY_COLUMN[name]
        for name in count_cols
    }
    return count_within(
        permits,
        PERMIT_NUMBER,
        POINT_COLUMN,
        lot_geometries,
        "geom",
        radius_ft,
        type_filters,
        [by],
    )


def nearby_permit_counts(
    permits: DataFrame,
    parcels: DataFrame,
    study: Study,
    count_cols: Sequence[str] = COUNT_COLUMNS,
) -> DataFrame:
    """Return exact permit counts within the study's radius. Both permit types share one spatial join."""
    return count_permits_near_parcels(
        recent_permits(permits, study, count_cols), parcels, study.radius_ft, count_cols
    )


def estimate_nearby_demolitions(
    permits: DataFrame, parcels: DataFrame, study: Study, radius_error: float = 0.1
) -> DataFrame:
    """Return an approximate count per parcel as ``estimate``. ``radius_error`` bounds the relative radius error."""
    demolitions = recent_permits(permits, study.alone, [DEMOLITION_COUNT])
    geometries = parcels.select(PIN, "geom_2025")
    radius = study.radius_ft
    return estimate_count_within(
        demolitions,
        PERMIT_NUMBER,
        POINT_COLUMN,
        geometries,
        "geom_2025",
        radius,
        radius * radius_error,
    )


def area_demolition_counts(
    permits: DataFrame, active_parcels: DataFrame, areas: DataFrame, study: Study
) -> DataFrame:
    """Count the recently demolished parcels in each parcel's community area.

    This coarse proxy for the radius count matches on PIN lists only. Areas with no demolitions are omitted.
    """
    pin_links = match_by_pin_list(
        recent_permits(permits, study, [DEMOLITION_COUNT]), [SNAPSHOT_YEAR]
    )
    demolished_pins = pin_links.select(
        SNAPSHOT_YEAR, F.col("target").alias(PIN)
    ).distinct()
    demolished_centroids = centroids(
        active_parcels.join(demolished_pins, PIN, "left_semi")
    )
    area_counts = (
        join_points_to_areas(demolished_centroids, "centroid", areas)
        .join(demolished_pins, PIN)
        .groupBy(SNAPSHOT_YEAR, "community_area")
        .agg(F.count_distinct(PIN).alias(DEMOLITION_COUNT))
    )
    return skew_join(
        assign_area(centroids(active_parcels), areas), area_counts, ["community_area"]
    )
