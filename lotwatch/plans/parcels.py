"""Parcel-level attributes from the parcel roll, assessor data and registries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.features import assessments, buildings, cohort, distress, places, sales
from lotwatch.features.columns import PIN
from lotwatch.operators.temporal import SNAPSHOT_YEAR
from lotwatch.sources.tables import SourceFolder
from lotwatch.study import Study


def parcel_cohort(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Select the modelling cohort of residential and vacant-land parcels, and flag corporate owners."""
    return cohort.build_cohort(SourceFolder(spark, folder)["parcels"], study)


def assessment_snapshot(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Return each cohort parcel's assessed values and land ratio as of the snapshot year."""
    return _cohort_assessments(SourceFolder(spark, folder), study).select(
        PIN, "assessment_year", "land_val", "total_val", "building_val", "land_ratio"
    )


def assessed_value_change(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Compute the change in each cohort parcel's land and building values since the baseline year."""
    sources = SourceFolder(spark, folder)
    snapshot = _cohort_assessments(sources, study)
    return assessments.with_value_changes(
        snapshot, sources["assessed_values"], study
    ).select(
        PIN,
        "land_val",
        "building_val",
        F.col("land_val_baseline").alias(f"land_val_{study.baseline_year}"),
        F.col("building_val_baseline").alias(f"building_val_{study.baseline_year}"),
        "land_val_change_pct",
        "building_val_change_pct",
    )


def _cohort_assessments(sources: SourceFolder, study: Study) -> DataFrame:
    snapshot = assessments.assessment_snapshot(sources["assessed_values"], study.alone)
    return cohort.restrict_to_cohort(
        snapshot, cohort.filter_cohort_parcels(sources["parcels"], study)
    )


def building_snapshot(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Return each PIN's building age, floor area, land area and wall type as of the snapshot year."""
    characteristics = SourceFolder(spark, folder)["building_characteristics"]
    return buildings.building_snapshot(characteristics, study.alone).drop(SNAPSHOT_YEAR)


def violation_features(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Count the recent code violations at each active parcel's address, and flag open ones."""
    sources = SourceFolder(spark, folder)
    parcels = cohort.active_parcels(sources["parcels"], study)
    return distress.violation_features(
        sources["violations"], parcels, study.alone
    ).drop(SNAPSHOT_YEAR)


def latest_market_sale(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Find each PIN's most recent arm's-length sale as of the snapshot date."""
    latest_sales = sales.latest_sale(
        SourceFolder(spark, folder)["property_sales"], study.alone
    )
    return latest_sales.select(PIN, "sale_date", "sale_year", "sale_price")


def registry_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the PINs that are registered as vacant or were forfeited in the tax sale."""
    sources = SourceFolder(spark, folder)
    return distress.registry_flags(sources["vacancy_registry"], sources["tax_sales"])


def parcel_centroids(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Compute the area and centroid of each active parcel."""
    parcels = cohort.active_parcels(SourceFolder(spark, folder)["parcels"], study)
    return (
        places.centroids(parcels)
        .select(PIN, "centroid.*")
        .toDF(PIN, "centroid_x", "centroid_y", "area_sf")
    )


def parcel_zoning(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Look up the zoning class and allowed density at each active parcel's centroid."""
    sources = SourceFolder(spark, folder)
    parcels = cohort.active_parcels(sources["parcels"], study)
    return places.assign_zoning(
        places.centroids(parcels), sources["zoning_districts"], sources["zoning_lookup"]
    )


def parcel_community_area(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Assign each active parcel to the community area that contains its centroid."""
    sources = SourceFolder(spark, folder)
    parcels = cohort.active_parcels(sources["parcels"], study)
    return places.assign_area(places.centroids(parcels), sources["community_areas"])
