"""Point-in-time assessed value features for each snapshot year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.features.cohort import active_parcels, is_residential, restrict_to_cohort
from lotwatch.features.columns import PIN
from lotwatch.functions.numbers import nan_to_null, ratio
from lotwatch.operators.temporal import SNAPSHOT_YEAR, latest_as_of, latest_per_key
from lotwatch.study import Study

# Assessment stages in order of precedence, from final to initial.
ASSESSMENT_STAGES = ("board", "certified", "mailed")

# Keep the latest year, breaking ties by highest total value, then highest land value.
DEDUP_ORDER_COLUMNS = ("assessment_year", "total_val", "land_val")


def with_assessed_values(assessments: DataFrame) -> DataFrame:
    """Return ``pin14``, ``assessment_year``, ``land_val`` and ``total_val`` for each row.

    Land and total values each use the latest non-null stage, so they may come from different stages.
    """

    def coalesce_stages(suffix: str) -> Column:
        return F.coalesce(
            *(nan_to_null(f"{stage}_{suffix}") for stage in ASSESSMENT_STAGES)
        )

    return assessments.select(
        F.col("pin").alias(PIN),
        F.col("year").alias("assessment_year"),
        coalesce_stages("land").alias("land_val"),
        coalesce_stages("tot").alias("total_val"),
    )


def assessment_snapshot(assessments: DataFrame, study: Study) -> DataFrame:
    """Return the latest assessment per PIN as of each snapshot year, with building value and land ratio."""
    cutoffs = {year: year for year in study.years}
    return latest_as_of(
        with_assessed_values(assessments), PIN, DEDUP_ORDER_COLUMNS, cutoffs
    ).withColumns(
        {
            "building_val": _building_value(),
            "land_ratio": ratio(F.col("land_val"), F.col("total_val")),
        }
    )


def with_value_changes(
    snapshot: DataFrame, assessments: DataFrame, study: Study
) -> DataFrame:
    """Add baseline-year values (no fallback to earlier years) and the fractional changes since then."""
    baseline_records = with_assessed_values(assessments).filter(
        F.col("assessment_year") == study.baseline_year
    )
    baseline = latest_per_key(baseline_records, PIN, DEDUP_ORDER_COLUMNS).select(
        PIN,
        F.col("land_val").alias("land_val_baseline"),
        _building_value().alias("building_val_baseline"),
    )
    changes = {
        f"{column}_change_pct": ratio(
            F.col(column) - F.col(f"{column}_baseline"), F.col(f"{column}_baseline")
        )
        for column in ("land_val", "building_val")
    }
    return snapshot.join(baseline, PIN, "left").withColumns(changes)


def residential_land_ratios(
    parcels: DataFrame, assessments: DataFrame, study: Study
) -> DataFrame:
    """Return ``land_ratio`` per active residential parcel and snapshot year, keeping only values in [0, 1].

    Unlike the cohort, this includes condominiums and parcels without geometry, and excludes bare land.
    """
    residential_parcels = active_parcels(parcels, study).filter(is_residential())
    return (
        restrict_to_cohort(assessment_snapshot(assessments, study), residential_parcels)
        .select(
            SNAPSHOT_YEAR, F.try_divide("land_val", "total_val").alias("land_ratio")
        )
        .filter(F.col("land_ratio").between(0, 1))
    )


def _building_value() -> Column:
    return nan_to_null(F.col("total_val") - F.col("land_val"))
