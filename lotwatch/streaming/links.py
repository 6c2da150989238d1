"""Labels and renovation features from a stream of permits.

A location-based link is provisional: it is retracted if a later amendment claims its permit. Date
aggregates do not support retraction, so links and claimed permit numbers are stored in state tables,
from which each micro-batch recomputes only the affected parcels. A small batch scans the parcels table,
but reads only the relevant pages of the state tables and shuffles only the relevant rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.features import linkage
from lotwatch.features.cohort import active_parcels
from lotwatch.features.columns import PIN
from lotwatch.features.linkage import LOCATION, PERMIT_NUMBER, TARGET_KEYS, LinkTargets
from lotwatch.features.permits import (
    outcome_permits,
    renovation_permits,
    summarise_renovations,
)
from lotwatch.operators.frames import skew_join, union_all
from lotwatch.operators.temporal import SNAPSHOT_YEAR
from lotwatch.session import as_table, run_concurrently
from lotwatch.sources.store import BatchLog, KeyedTable
from lotwatch.streaming.runner import StreamJob
from lotwatch.study import Study

_LINK_COLUMNS = (SNAPSHOT_YEAR, PERMIT_NUMBER, "issue_date", "item")


def demolition_label_stream(
    permits: DataFrame,
    parcels: DataFrame,
    parcel_shapes: DataFrame,
    folder: str,
    study: Study,
) -> StreamJob:
    """Build a job that maintains the first demolition date and permit count of each demolished PIN."""

    def summarise(links: DataFrame, targets: LinkTargets) -> DataFrame:
        # A numbered permit is only linked by location if it has no other link.
        summary = linkage.summarise_links(
            links, targets, worth=F.lit(1), sole_route=F.lit(True)
        )
        return summary.withColumnsRenamed(
            {"first_date": "first_demolition_date", "total": "permit_count"}
        )

    return _build_link_stream(
        outcome_permits(permits, study.alone).withColumn("item", F.col(PERMIT_NUMBER)),
        LinkTargets.on_map(
            active_parcels(parcels, study), parcel_shapes
        ).with_one_lot_per_pin(),
        summarise,
        "pin14 string, first_demolition_date date, permit_count long",
        folder,
    )


def renovation_stream(
    permits: DataFrame, parcels: DataFrame, folder: str, study: Study
) -> StreamJob:
    """Build a job that maintains each PIN's last renovation date and recent spending. Duplicate permits count once."""
    return _build_link_stream(
        renovation_permits(permits, study.alone),
        LinkTargets.on_roll(active_parcels(parcels, study), study.tolerance_ft),
        summarise_renovations,
        "pin14 string, last_renovation_date date, years_since_renovation double, renovation_investment double",
        folder,
    )


def _build_link_stream(
    permits: DataFrame,
    targets: LinkTargets,
    summarise: Callable[[DataFrame, LinkTargets], DataFrame],
    schema: str,
    folder: str,
) -> StreamJob:
    spark = permits.sparkSession
    state = _LinkStateTables.open(spark, folder)
    result = KeyedTable(spark, f"{folder}/result", schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            # Fast path: the initial load, usually by far the largest batch, has no earlier links to reconcile.
            new_links, _ = state.record(batch_id, batch_df, targets)
            result.upsert(summarise(new_links, targets), batch_id)
            return

        batch_df = as_table(batch_df, spark)
        new_links, new_claims = state.record(
            batch_id, batch_df, targets.around(batch_df)
        )
        changed_keys = as_table(
            union_all([new_links, state.provisional.seek(new_claims)])
            .select(*TARGET_KEYS)
            .distinct()
        )
        affected_pins = as_table(
            linkage.to_parcels(changed_keys, targets).select(PIN).distinct()
        )

        affected_targets = targets.of(affected_pins)
        summary = summarise(
            state.standing_links(affected_targets.routes_to(affected_pins)),
            affected_targets,
        )
        updates = affected_pins.join(
            summary.withColumn("unlinked", F.lit(False)), PIN, "left"
        )
        result.upsert(updates.fillna({"unlinked": True}), batch_id, removed="unlinked")

    return StreamJob(permits, upsert_batch, result, folder)


@dataclass(frozen=True)
class _LinkStateTables:
    """State tables for all links, keyed by target, and for provisional links and claims, keyed by permit number."""

    links: BatchLog
    provisional: BatchLog
    claims: BatchLog

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> _LinkStateTables:
        permit_logs = (
            BatchLog(spark, f"{folder}/{name}", [PERMIT_NUMBER])
            for name in ("provisional", "claims")
        )
        return cls(
            BatchLog(spark, f"{folder}/links", TARGET_KEYS, _compact_links),
            *permit_logs,
        )

    def record(
        self, batch_id: int, permits: DataFrame, targets: LinkTargets
    ) -> list[DataFrame]:
        """Append a batch's links and claims to the state tables, and return both."""

        def append_links() -> DataFrame:
            links = self.links.append(
                batch_id, linkage.link_events(permits, targets, _LINK_COLUMNS)
            )
            self.provisional.append(
                batch_id,
                links.filter(_is_provisional())
                .select(PERMIT_NUMBER, *TARGET_KEYS)
                .dropna(),
            )
            return links

        claims = (
            linkage.claims(permits, targets.active)
            .filter("claimed")
            .select(PERMIT_NUMBER)
        )
        return run_concurrently(
            permits.sparkSession,
            [append_links, lambda: self.claims.append(batch_id, claims)],
        )

    def standing_links(self, target_keys: DataFrame) -> DataFrame:
        """Return the links to the given targets, excluding provisional links retracted by a claim."""
        links = as_table(
            self.links.seek(as_table(target_keys.select(*TARGET_KEYS).distinct()))
        )
        provisional = links.filter(_is_provisional())
        claimed = self.claims.seek(provisional)
        return union_all(
            [
                links.filter(~_is_provisional()),
                skew_join(provisional, claimed, [PERMIT_NUMBER], "left_anti"),
            ]
        )


def _compact_links(links: DataFrame) -> DataFrame:
    """Compact links that can neither be retracted nor add to a total to their earliest and latest date per target."""
    permit_number = F.when(_is_provisional(), F.col(PERMIT_NUMBER)).alias(PERMIT_NUMBER)
    date_bounds = F.array_distinct(F.array(F.min("issue_date"), F.max("issue_date")))
    return links.groupBy(SNAPSHOT_YEAR, *TARGET_KEYS, "item", permit_number).agg(
        F.explode(date_bounds).alias("issue_date")
    )


def _is_provisional() -> Column:
    return F.col("tier") == LOCATION
