"""Record linkage between permits and parcels.

Permits have no reliable join key to parcels, so matching uses three tiers:

* ``address``: every active parcel with the permit's address (case-insensitive);
* ``pin_list``: every PIN listed on the permit, whether or not it is on the tax roll;
* ``location``: every lot at the permit's point. Points often fall on a neighbouring lot, so this
  tier is only a fallback for permits not matched (``claimed``) by either of the other tiers.

A *link* references a ``target``: an address, a PIN or a lot, depending on its ``tier``. Links are
aggregated per target before being joined to the target's parcels. For a hot address with hundreds
of units, the cost is therefore O(permits + units) rather than O(permits * units).

``scope`` lists grouping columns, such as the snapshot year; ``claimed`` is evaluated per group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.features.cohort import get_parcel_lots
from lotwatch.features.columns import PIN
from lotwatch.functions.text import address_key, json_elements
from lotwatch.operators.frames import skew_join, union_all, with_column_once
from lotwatch.operators.spatial import prefilter_nearby_shapes, within_distance_join
from lotwatch.session import as_table, materialize

ADDRESS = "address"
PIN_LIST = "pin_list"
LOCATION = "location"

TARGET_KEYS = ["tier", "target"]
PERMIT_NUMBER = "permit_"
POINT_COLUMN = "geom_3435"
LINKING_COLUMNS = (PERMIT_NUMBER, "address", "pins_jsonb", POINT_COLUMN)


@dataclass(frozen=True)
class LinkTargets:
    """Match candidates for permits: the addresses of ``active`` parcels, and ``lots`` within a distance tolerance.

    ``pins_repeat`` indicates whether ``lots`` may have multiple rows per PIN. ``outlines``, if given,
    holds the deduplicated lot geometries and is used instead of the geometry column in ``lots``.
    """

    active: DataFrame
    lots: DataFrame
    tolerance_ft: float
    pins_repeat: bool
    outlines: DataFrame | None = None

    @classmethod
    def on_roll(cls, active_parcels: DataFrame, tolerance_ft: float) -> LinkTargets:
        """Build targets that match permits within ``tolerance_ft`` of the active parcels' geometries."""
        return cls(
            active_parcels,
            get_parcel_lots(active_parcels),
            tolerance_ft,
            pins_repeat=False,
        )

    @classmethod
    def on_map(cls, active_parcels: DataFrame, parcel_shapes: DataFrame) -> LinkTargets:
        """Build zero-tolerance targets from the separate ``parcel_shapes`` table, which includes retired lots."""
        return cls(
            active_parcels,
            get_parcel_lots(parcel_shapes, "geom"),
            0.0,
            pins_repeat=True,
        )

    def with_one_lot_per_pin(self) -> LinkTargets:
        """Assign each PIN with multiple geometries a synthetic lot ID that covers all of them."""
        multi_lot_pins = (
            self.lots.groupBy(PIN)
            .agg((F.min("lot") < F.max("lot")).alias("scattered"))
            .filter("scattered")
        )
        lot_id = F.when(F.col("scattered"), F.concat(F.lit("pin "), PIN)).otherwise(
            F.col("lot")
        )
        lots = skew_join(self.lots, multi_lot_pins, [PIN], "left").select(
            PIN, lot_id.alias("lot"), "geom"
        )
        return replace(self, lots=as_table(lots))

    def around(self, permits: DataFrame) -> LinkTargets:
        """Prune parcels and lots to the candidates for a small batch of permits, without changing its matches."""
        addresses = as_table(match_by_address(permits, []).distinct())
        matched_parcels = self.active.join(
            addresses, address_key("address") == addresses.target, "left_semi"
        )
        nearby_lots = prefilter_nearby_shapes(
            permits, POINT_COLUMN, self.lots, "geom", self.tolerance_ft
        )
        return replace(
            self,
            active=as_table(matched_parcels.select(PIN, "address")),
            lots=as_table(nearby_lots),
        )

    def of(self, pins: DataFrame) -> LinkTargets:
        """Restrict targets to the given PINs, so links to their addresses and lots resolve to no other parcel."""
        return replace(
            self,
            active=self.active.join(pins, PIN, "left_semi"),
            lots=self.lots.join(pins, PIN, "left_semi"),
        )

    @property
    def members(self) -> DataFrame:
        """Mapping from ``tier`` and ``target`` to ``pin14`` for every parcel at each address and lot."""
        lot_members = self.lots.select(PIN, *_link_columns(LOCATION, F.col("lot")))
        return union_all(
            [
                match_by_address(self.active, [PIN]),
                lot_members.distinct() if self.pins_repeat else lot_members,
            ]
        )

    def routes_to(self, pins: DataFrame) -> DataFrame:
        """Expand each row to one row per ``tier`` and ``target`` that resolves to its PIN. PINs must be unique."""
        return union_all(
            [
                pins.select("*", *_link_columns(PIN_LIST, F.col(PIN))),
                skew_join(self.members, pins, [PIN]),
            ]
        )


def filter_numbered_permits(permits: DataFrame) -> DataFrame:
    return permits.filter(F.col(PERMIT_NUMBER).isNotNull())


def match_by_address(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return a link for each row with a non-null address. The link is an orphan if no parcel has that address."""
    with_address = df.filter(F.col("address").isNotNull())
    return with_address.select(
        *keep_cols, *_link_columns(ADDRESS, address_key("address"))
    )


def match_by_pin_list(permits: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode each permit's JSON PIN list into one link per non-null element, keeping duplicates."""
    exploded = with_parsed_pins(permits).withColumn(
        "named_pin", F.explode("named_pins")
    )
    return exploded.select(
        *keep_cols, *_link_columns(PIN_LIST, F.col("named_pin"))
    ).filter("target IS NOT NULL")


def match_by_location(
    permits: DataFrame, targets: LinkTargets, keep_cols: Sequence[str]
) -> DataFrame:
    """Return a link to each lot within the distance tolerance of a permit's point."""
    lot_geometries = targets.outlines or targets.lots.select("lot", "geom")
    matches = within_distance_join(
        permits.select(*keep_cols, POINT_COLUMN),
        POINT_COLUMN,
        lot_geometries,
        "geom",
        targets.tolerance_ft,
    )
    return matches.select(*keep_cols, *_link_columns(LOCATION, F.col("lot")))


def with_parsed_pins(permits: DataFrame) -> DataFrame:
    """Keep permits that have a PIN list and parse it into the array column ``named_pins``."""
    with_pin_list = permits.filter(F.col("pins_jsonb").isNotNull())
    return with_column_once(
        with_pin_list, "named_pins", json_elements(F.col("pins_jsonb"))
    )


def claims(
    permits: DataFrame, active_parcels: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return a ``claimed`` flag per permit number, marking it as matched by address or PIN list.

    The flag is true if any of the permit's rows has an active parcel's address or a PIN list, even an empty one.
    """
    addresses = (
        match_by_address(active_parcels, [])
        .select("target", F.lit(True).alias("known"))
        .distinct()
    )
    permit_keys = filter_numbered_permits(permits).select(
        *scope,
        PERMIT_NUMBER,
        address_key("address").alias("target"),
        F.col("pins_jsonb").isNotNull().alias("listed"),
    )
    return (
        skew_join(permit_keys, addresses, ["target"], "left")
        .groupBy(*scope, PERMIT_NUMBER)
        .agg(F.bool_or(F.col("listed") | F.col("known").isNotNull()).alias("claimed"))
    )


def unmatched_events(
    permits: DataFrame, active_parcels: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of permits not matched by address or PIN list, plus all rows with a null permit number."""
    is_unnumbered = F.col(PERMIT_NUMBER).isNull()
    unmatched_permits = claims(permits, active_parcels, scope).filter(~F.col("claimed"))
    candidates = permits.filter(is_unnumbered | F.col("pins_jsonb").isNull())
    return (
        skew_join(candidates, unmatched_permits, [*scope, PERMIT_NUMBER], "left")
        .filter(is_unnumbered | F.col("claimed").isNotNull())
        .select(*permits.columns)
    )


def link_events(
    permits: DataFrame,
    targets: LinkTargets,
    keep_cols: Sequence[str],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Union the links from all three tiers, retaining ``scope`` and ``keep_cols``. May return duplicates."""
    columns = [*scope, *keep_cols]
    return union_all(
        [
            match_by_address(permits, columns),
            match_by_pin_list(permits, columns),
            match_by_location(
                unmatched_events(permits, targets.active, scope), targets, columns
            ),
        ]
    )


def drop_orphan_links(links: DataFrame, targets: LinkTargets) -> DataFrame:
    """Drop address links that match no active parcel."""
    is_address_link = F.col("tier") == ADDRESS
    addresses = match_by_address(targets.active, []).distinct()
    matched_links = skew_join(
        links.filter(is_address_link), addresses, ["target"], "left_semi"
    )
    return union_all([matched_links, links.filter(~is_address_link)])


def to_parcels(
    links: DataFrame,
    targets: LinkTargets,
    join_fn: Callable[..., DataFrame] = skew_join,
) -> DataFrame:
    """Resolve each link's ``target`` to ``pin14``, returning one row per matching parcel."""
    is_pin_link = F.col("tier") == PIN_LIST
    return union_all(
        [
            links.filter(is_pin_link).withColumnRenamed("target", PIN),
            join_fn(links.filter(~is_pin_link), targets.members, TARGET_KEYS).drop(
                "target"
            ),
        ]
    )


def summarise_links(
    links: DataFrame,
    targets: LinkTargets,
    worth: Column,
    sole_route: Column,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Aggregate links per parcel into ``first_date``, ``last_date`` and the ``total`` value of distinct items.

    Args:
        links: Links with ``issue_date`` and ``item``. Items are deduplicated per parcel across
            all links. A link with a null item contributes only its date.
        targets: The addresses and lots that the links reference.
        worth: Expression for the amount that an ``item`` adds to the total.
        sole_route: Predicate that is true if an ``item`` can match a parcel only through one location link.
            Such links are pre-aggregated per lot; the rest are deduplicated per parcel against address links.
        scope: Additional grouping columns.
    """
    tier, item = F.col("tier"), F.col("item")
    date_aggs = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    total_agg = F.sum("total").alias("total")

    dated_links = links.withColumns(
        {"first_date": F.col("issue_date"), "last_date": F.col("issue_date")}
    )
    distinct_links = materialize(
        dated_links.groupBy(*scope, *TARGET_KEYS, "item").agg(*date_aggs)
    )
    needs_dedup = item.isNotNull() & (
        (tier == PIN_LIST) | ((tier == LOCATION) & ~sole_route)
    )

    per_target = (
        distinct_links.filter(~needs_dedup)
        .withColumn("total", F.when(item.isNotNull(), worth))
        .groupBy(*scope, *TARGET_KEYS)
        .agg(*date_aggs, total_agg)
    )

    address_items = distinct_links.filter((tier == ADDRESS) & item.isNotNull()).select(
        *scope, "target", "item", F.lit(True).alias("counted")
    )
    per_parcel = (
        to_parcels(distinct_links.filter(needs_dedup), targets)
        .groupBy(*scope, PIN, "item")
        .agg(*date_aggs)
    )
    per_parcel = (
        skew_join(per_parcel, match_by_address(targets.active, [PIN]), [PIN], "left")
        .join(address_items, [*scope, "target", "item"], "left")
        .withColumn("total", F.when(F.col("counted").isNull(), worth))
    )

    combined = union_all([to_parcels(per_target, targets), per_parcel])
    return combined.groupBy(*scope, PIN).agg(*date_aggs, total_agg).fillna({"total": 0})


def _link_columns(tier: str, target: Column) -> list[Column]:
    return [F.lit(tier).alias("tier"), target.alias("target")]
