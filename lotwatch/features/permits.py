"""Demolition labels and renovation features derived from each parcel's own permits."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.features import codes
from lotwatch.features.columns import LABEL, PIN
from lotwatch.features.linkage import (
    LINKING_COLUMNS,
    PERMIT_NUMBER,
    LinkTargets,
    link_events,
    summarise_links,
    to_parcels,
)
from lotwatch.features.roll import ParcelRoll
from lotwatch.functions.numbers import nan_to_null, to_cents
from lotwatch.operators.temporal import SNAPSHOT_YEAR, events_in_window
from lotwatch.session import as_table, run_concurrently, materialize
from lotwatch.study import LOOKBACK_YEARS, Study

DAYS_PER_YEAR = 365.25


def is_demolition() -> Column:
    return F.col("_permit_type") == codes.DEMOLITION


def is_new_construction() -> Column:
    return F.col("_permit_type") == codes.NEW_CONSTRUCTION


def outcome_permits(permits: DataFrame, study: Study) -> DataFrame:
    """Return the demolition permits issued in each snapshot year's outcome window."""
    return events_in_window(
        permits.filter(is_demolition()), "issue_date", study.outcomes
    )


def demolition_labels(
    permits: DataFrame,
    active_parcels: DataFrame,
    parcel_shapes: DataFrame,
    study: Study,
) -> DataFrame:
    """Return positive labels for PINs linked to a demolition permit in each snapshot year's outcome window."""
    targets = LinkTargets.on_map(active_parcels, parcel_shapes)
    # Materialize because linking scans its input several times, and demolitions are a tiny share of the largest table.
    demolitions = materialize(
        outcome_permits(permits, study).select(SNAPSHOT_YEAR, *LINKING_COLUMNS)
    )
    links = link_events(demolitions, targets, [], scope=[SNAPSHOT_YEAR])
    demolished_pins = (
        to_parcels(links.distinct(), targets).select(PIN, SNAPSHOT_YEAR).distinct()
    )
    return demolished_pins.withColumn(LABEL, F.lit(1))


def renovation_permits(permits: DataFrame, study: Study) -> DataFrame:
    """Return all permits with a non-null, non-demolition type as of each snapshot year.

    ``item`` is a struct of permit number, date and cost that counts towards renovation investment. It is
    null if the cost is missing or zero, or the permit predates the lookback window; only the date is used then.
    """
    cost = nan_to_null("_estimated_cost")
    in_lookback = F.year("issue_date") >= F.col(SNAPSHOT_YEAR) - LOOKBACK_YEARS
    cost_item = F.when(
        in_lookback & (cost != 0),
        F.struct(PERMIT_NUMBER, "issue_date", cost.alias("cost")),
    )
    renovations = events_in_window(
        permits.filter(~is_demolition()), "issue_date", study.history
    )
    return renovations.withColumn("item", cost_item)


def summarise_renovations(links: DataFrame, targets: LinkTargets) -> DataFrame:
    """Aggregate ``renovation_permits`` links into each parcel's latest permit date and recent spending."""
    summary = summarise_links(
        links,
        targets,
        worth=to_cents(F.col("item.cost")),
        # A numbered permit is linked by location only if it has no other link, and each parcel on
        # the tax roll has a single lot.
        sole_route=F.col(f"item.{PERMIT_NUMBER}").isNotNull(),
        scope=[SNAPSHOT_YEAR],
    )
    year_end = F.make_date(SNAPSHOT_YEAR, F.lit(12), F.lit(31))
    return summary.select(
        PIN,
        SNAPSHOT_YEAR,
        F.col("last_date").alias("last_renovation_date"),
        years_between(F.col("last_date"), year_end).alias("years_since_renovation"),
        (F.col("total") / 100).alias("renovation_investment"),
    )


def renovation_features(
    permits: DataFrame, roll: ParcelRoll, study: Study
) -> DataFrame:
    """Return years since the last permit and spending in the lookback window, per PIN and snapshot year.

    A permit's full cost is attributed to every parcel it links to.
    """
    # Scan the largest table once and reuse the result for all three tiers and the ``claims`` check.
    projected = renovation_permits(permits, study).select(
        SNAPSHOT_YEAR, *LINKING_COLUMNS, "issue_date", "item"
    )
    renovations, *_ = run_concurrently(
        permits.sparkSession,
        [partial(as_table, projected), roll.parcels, roll.outlines],
    )
    targets = roll.targets()
    links = link_events(
        renovations, targets, ["issue_date", "item"], scope=[SNAPSHOT_YEAR]
    )
    return summarise_renovations(links, targets)


def years_between(start: Column, end: Column) -> Column:
    """Return the difference between two dates in 365.25-day years, rounded to one decimal place."""
    return F.round(F.datediff(end, start) / DAYS_PER_YEAR, 1)
