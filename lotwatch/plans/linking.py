"""Permit-to-parcel record linkage: derived features and match quality for each tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.features import linkage, permits, rebuilds
from lotwatch.features.cohort import active_parcels, get_parcel_lots, with_pin_state
from lotwatch.features.columns import PIN
from lotwatch.features.linkage import (
    ADDRESS,
    LOCATION,
    PERMIT_NUMBER,
    PIN_LIST,
    POINT_COLUMN,
    LinkTargets,
    filter_numbered_permits,
)
from lotwatch.features.roll import ParcelRoll
from lotwatch.functions.geometry import has_valid_coordinates, shape_id
from lotwatch.functions.text import address_key
from lotwatch.operators.components import connected_components
from lotwatch.operators.frames import fan_out_join, skew_join, union_all
from lotwatch.operators.spatial import intersects_join
from lotwatch.operators.temporal import SNAPSHOT_YEAR
from lotwatch.session import materialize
from lotwatch.sources.tables import SourceFolder
from lotwatch.study import Study

TIERS = (ADDRESS, PIN_LIST, LOCATION)


def demolition_labels(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Label the PINs demolished in the outcome window, matching by address or PIN list with a location fallback."""
    sources = SourceFolder(spark, folder)
    parcels = active_parcels(sources["parcels"], study)
    labels = permits.demolition_labels(
        sources["permits"], parcels, sources["parcel_shapes"], study.alone
    )
    return labels.drop(SNAPSHOT_YEAR)


def renovation_features(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Compute each PIN's recent spending and the time since its last non-demolition permit."""
    sources = SourceFolder(spark, folder)
    roll = ParcelRoll(sources["parcels"], study)
    return permits.renovation_features(sources["permits"], roll, study.alone).drop(
        SNAPSHOT_YEAR
    )


def permit_address_matches(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Match all permits to active parcels by address, with the parcel count for each permit.

    Both counts are pre-aggregated by permit and address, so the output pairs are never shuffled.
    """
    sources = SourceFolder(spark, folder)
    parcel_addresses = linkage.match_by_address(
        active_parcels(sources["parcels"], study), [PIN]
    )
    permit_addresses = (
        linkage.match_by_address(
            filter_numbered_permits(sources["permits"]), [PERMIT_NUMBER]
        )
        .groupBy(PERMIT_NUMBER, "target")
        .agg(F.count("*").alias("row_count"))
    )
    parcel_counts = (
        skew_join(
            permit_addresses, parcel_addresses.groupBy("target").count(), ["target"]
        )
        .groupBy(PERMIT_NUMBER)
        .agg(F.sum("count").alias("parcel_count"))
    )
    pairs = fan_out_join(
        skew_join(permit_addresses, parcel_counts, [PERMIT_NUMBER]),
        parcel_addresses,
        ["target"],
    )
    return pairs.select(PERMIT_NUMBER, PIN, "row_count", "parcel_count")


def permit_pin_list_matches(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Explode the permits' PIN lists into (permit, PIN) pairs, and flag which PINs exist."""
    sources = SourceFolder(spark, folder)
    mention_counts = (
        linkage.match_by_pin_list(
            filter_numbered_permits(sources["permits"]), [PERMIT_NUMBER]
        )
        .groupBy(PERMIT_NUMBER, F.col("target").alias(PIN))
        .agg(F.count("*").alias("mention_count"))
    )
    pairs_with_state = with_pin_state(mention_counts, sources["parcels"], study)
    return pairs_with_state.select(PERMIT_NUMBER, PIN, "mention_count", "pin_state")


def unmatched_permits(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Return the permits with no match by address or PIN list."""
    sources = SourceFolder(spark, folder)
    parcels = active_parcels(sources["parcels"], study)
    return (
        linkage.unmatched_events(filter_numbered_permits(sources["permits"]), parcels)
        .groupBy(PERMIT_NUMBER)
        .agg(
            F.count("*").alias("row_count"),
            F.min("issue_date").alias("first_issue_date"),
            F.bool_or(has_valid_coordinates(POINT_COLUMN)).alias("has_point"),
        )
    )


def permit_parcel_links(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Link the full permit history to parcels, and record which tiers produced each link."""
    permit_history, targets = _load_permits_and_targets(spark, folder, study)
    links = linkage.link_events(permit_history, targets, [PERMIT_NUMBER]).distinct()
    tier_flags = [
        F.bool_or(F.col("tier") == tier).alias(f"by_{tier}") for tier in TIERS
    ]
    return (
        linkage.to_parcels(materialize(links), targets, fan_out_join)
        .groupBy(PERMIT_NUMBER, PIN)
        .agg(*tier_flags)
    )


def linkage_coverage_by_year(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Count permits per year by the tiers that link them, including unlinked permits."""
    permit_history, targets = _load_permits_and_targets(spark, folder, study)
    links = linkage.drop_orphan_links(
        linkage.link_events(permit_history, targets, [PERMIT_NUMBER]), targets
    )
    permit_tiers = (
        union_all([links, permit_history.select(PERMIT_NUMBER, "issue_date")])
        .groupBy(PERMIT_NUMBER)
        .agg(
            F.year(F.min("issue_date")).alias("issue_year"),
            *(F.bool_or(F.col("tier").eqNullSafe(tier)).alias(tier) for tier in TIERS),
        )
    )
    by_address, by_pin_list, by_location = map(F.col, TIERS)
    return (
        permit_tiers.filter(F.col("issue_year").isNotNull())
        .groupBy("issue_year")
        .agg(
            F.count("*").alias("permit_count"),
            F.count_if(by_address & ~by_pin_list).alias("address_only"),
            F.count_if(by_pin_list & ~by_address).alias("pin_list_only"),
            F.count_if(by_address & by_pin_list).alias("address_and_list"),
            F.count_if(by_location).alias("location_only"),
            F.count_if(~(by_address | by_pin_list | by_location)).alias("unlinked"),
        )
    )


def geocode_agreement(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Count permit rows per year by whether the point is on the address-matched parcel, another parcel or none."""
    sources = SourceFolder(spark, folder)
    parcels = active_parcels(sources["parcels"], study)
    address = address_key("address").alias("address_key")
    group_keys = ["issue_year", "address_key", POINT_COLUMN]
    permit_locations = (
        sources["permits"]
        .filter(F.col("issue_date").isNotNull() & has_valid_coordinates(POINT_COLUMN))
        .groupBy(F.year("issue_date").alias("issue_year"), address, POINT_COLUMN)
        .agg(F.count("*").alias("rows"))
    )
    permit_locations = skew_join(
        permit_locations,
        parcels.select(address).distinct(),
        ["address_key"],
        "left_semi",
    )

    lot_addresses = parcels.select(
        shape_id("geom_2025").alias("lot"), address, F.lit(True).alias("own")
    )
    spatial_matches = intersects_join(
        permit_locations, POINT_COLUMN, get_parcel_lots(parcels).drop(PIN), "geom"
    )
    match_counts = (
        skew_join(
            spatial_matches, lot_addresses.distinct(), ["lot", "address_key"], "left"
        )
        .groupBy(*group_keys)
        .agg(
            F.max("rows").alias("on_any"),
            F.max(F.when(F.col("own"), F.col("rows"))).alias("on_own"),
        )
    )
    total, on_any, on_own = (
        F.coalesce(F.sum(column), F.lit(0)) for column in ("rows", "on_any", "on_own")
    )
    return (
        union_all([permit_locations, match_counts])
        .groupBy("issue_year")
        .agg(
            total.alias("row_count"),
            on_own.alias("on_own_parcel"),
            (on_any - on_own).alias("on_other_parcel"),
            (total - on_any).alias("on_no_parcel"),
        )
    )


def teardown_rebuilds(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """For each PIN ever demolished, determine whether new construction followed and how soon."""
    return rebuilds.teardown_rebuilds(*_load_permits_and_targets(spark, folder, study))


def permit_site_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group PINs into development sites: the connected components of PINs listed together on permits."""
    pin_lists = SourceFolder(spark, folder)["permits"].select("pins_jsonb").distinct()
    # Linking each PIN to the minimum PIN in its list connects the list with only one edge per PIN.
    edges = (
        linkage.with_parsed_pins(pin_lists)
        .select("named_pins", F.array_min("named_pins").alias("a"))
        .select("a", F.explode("named_pins").alias("b"))
        .filter(F.col("b").isNotNull())
    )
    return connected_components(edges).toDF(PIN, "site_id", "site_size")


def _load_permits_and_targets(
    spark: SparkSession, folder: str, study: Study
) -> tuple[DataFrame, LinkTargets]:
    """Return all numbered permits and the active parcels to link them to."""
    sources = SourceFolder(spark, folder)
    targets = LinkTargets.on_roll(
        active_parcels(sources["parcels"], study), study.tolerance_ft
    )
    return filter_numbered_permits(sources["permits"]), targets
