"""Features indicating whether new construction followed a demolition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.features.columns import PIN
from lotwatch.features.linkage import (
    LINKING_COLUMNS,
    PERMIT_NUMBER,
    TARGET_KEYS,
    LinkTargets,
    link_events,
    filter_numbered_permits,
    to_parcels,
)
from lotwatch.features.permits import is_demolition, is_new_construction
from lotwatch.operators.frames import skew_join
from lotwatch.session import materialize


def teardown_rebuilds(permits: DataFrame, targets: LinkTargets) -> DataFrame:
    """Return ``demolished_on``, the next construction date ``rebuilt_on`` and ``days_to_rebuild`` per demolished PIN.

    The date on each permit row applies to all of that permit's parcels. To avoid join fan-out (a
    permit's parcels times its dates, or an address's units times its permits), the next construction
    date is computed once per distinct lookup key and then joined back to targets and parcels.
    """
    issue_date = F.col("issue_date")
    # ``calendar`` hashes a permit's set of construction dates, whose size is bounded by the history length.
    permit_dates = materialize(
        filter_numbered_permits(permits)
        .filter((is_demolition() | is_new_construction()) & issue_date.isNotNull())
        .groupBy(PERMIT_NUMBER)
        .agg(
            F.min(F.when(is_demolition(), issue_date)).alias("demolished_on"),
            F.sort_array(
                F.collect_set(F.when(is_new_construction(), issue_date))
            ).alias("days"),
        )
        .withColumn("calendar", F.md5(F.col("days").cast("string")))
    )
    relevant_permits = materialize(
        skew_join(
            permits.select(*LINKING_COLUMNS), permit_dates, [PERMIT_NUMBER], "left_semi"
        )
    )
    links = link_events(relevant_permits, targets, [PERMIT_NUMBER])
    target_dates = materialize(
        skew_join(links, permit_dates, [PERMIT_NUMBER])
        .groupBy(*TARGET_KEYS, "calendar")
        .agg(_min_column("demolished_on"))
    )

    first_demolitions = (
        target_dates.dropna().groupBy(*TARGET_KEYS).agg(_min_column("demolished_on"))
    )
    demolished_parcels = (
        to_parcels(first_demolitions, targets)
        .groupBy(PIN)
        .agg(_min_column("demolished_on"))
    )
    parcel_targets = materialize(targets.routes_to(demolished_parcels))

    lookup_keys = [*TARGET_KEYS, "demolished_on"]
    lookups = skew_join(
        target_dates.drop("demolished_on"),
        parcel_targets.select(*lookup_keys).distinct(),
        TARGET_KEYS,
    )
    next_construction_date = F.array_min(
        F.filter("days", lambda day: day >= F.col("demolished_on"))
    )
    rebuild_dates = skew_join(
        lookups.select("calendar", "demolished_on").distinct(),
        permit_dates.select("calendar", "days").distinct(),
        ["calendar"],
    ).select("calendar", "demolished_on", next_construction_date.alias("rebuilt_on"))
    target_rebuilds = (
        skew_join(lookups, rebuild_dates, ["calendar", "demolished_on"])
        .groupBy(*lookup_keys)
        .agg(_min_column("rebuilt_on"))
    )

    return (
        skew_join(parcel_targets, target_rebuilds, lookup_keys, "left")
        .groupBy(PIN, "demolished_on")
        .agg(_min_column("rebuilt_on"))
        .withColumn("days_to_rebuild", F.datediff("rebuilt_on", "demolished_on"))
    )


def _min_column(column: str) -> Column:
    return F.min(column).alias(column)
