"""Spatial queries on permits: lot intersections, proximity, community area counts and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.features import nearby
from lotwatch.features.cohort import active_parcels, get_parcel_lots
from lotwatch.features.columns import PIN
from lotwatch.features.linkage import (
    PERMIT_NUMBER,
    POINT_COLUMN,
    filter_numbered_permits,
)
from lotwatch.features.permits import (
    is_demolition,
    is_new_construction,
    outcome_permits,
)
from lotwatch.features.places import join_points_to_areas
from lotwatch.operators.clusters import cluster_by_distance
from lotwatch.operators.frames import fan_out_join
from lotwatch.operators.spatial import distance_join, intersects_join
from lotwatch.operators.temporal import SNAPSHOT_YEAR
from lotwatch.sources.tables import SourceFolder
from lotwatch.study import Study

HOTSPOT_LINK_FT = 500.0


def nearby_demolitions(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Count the demolition permits of the last two years within the radius of each active parcel."""
    return _count_nearby_permits(
        SourceFolder(spark, folder), study, nearby.DEMOLITION_COUNT
    )


def nearby_new_construction(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Count the construction permits of the last two years within the radius of each active parcel."""
    return _count_nearby_permits(
        SourceFolder(spark, folder), study, nearby.CONSTRUCTION_COUNT
    )


def _count_nearby_permits(
    sources: SourceFolder, study: Study, count_column: str
) -> DataFrame:
    parcels = active_parcels(sources["parcels"], study)
    return nearby.nearby_permit_counts(
        sources["permits"], parcels, study.alone, [count_column]
    ).drop(SNAPSHOT_YEAR)


def approx_nearby_demolitions(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Estimate nearby demolitions for each active parcel with a geometry, with a radius error of at most 10%."""
    sources = SourceFolder(spark, folder)
    parcels_with_geometry = active_parcels(sources["parcels"], study).filter(
        F.size("geom_2025") > 0
    )
    counts = nearby.estimate_nearby_demolitions(
        sources["permits"], parcels_with_geometry, study
    )
    estimate = F.zeroifnull("estimate").alias("nearby_demo_estimate")
    return (
        parcels_with_geometry.select(PIN)
        .join(counts, PIN, "left")
        .select(PIN, estimate)
    )


def area_demolition_counts(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Count the recently demolished parcels in each active parcel's community area."""
    sources = SourceFolder(spark, folder)
    parcels = active_parcels(sources["parcels"], study)
    counts = nearby.area_demolition_counts(
        sources["permits"], parcels, sources["community_areas"], study.alone
    )
    return counts.select(PIN, "community_area", nearby.DEMOLITION_COUNT)


def permits_on_parcel_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Join each permit to the parcel geometries that its point intersects, including their boundaries."""
    sources = SourceFolder(spark, folder)
    lots = get_parcel_lots(sources["parcel_shapes"], "geom")
    any_inside = F.bool_or("strictly_inside").alias("strictly_inside")
    matches = intersects_join(
        _permit_points(sources), POINT_COLUMN, lots.drop(PIN), "geom"
    )
    matches = matches.groupBy(PERMIT_NUMBER, "lot").agg(any_inside)
    return (
        fan_out_join(matches, lots.select("lot", PIN).distinct(), ["lot"])
        .groupBy(PERMIT_NUMBER, PIN)
        .agg(any_inside)
    )


def permits_near_parcels(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Find the active parcels within the tolerance of each permit's point, with the distance."""
    sources = SourceFolder(spark, folder)
    lots = get_parcel_lots(active_parcels(sources["parcels"], study))
    nearby_lots = (
        distance_join(
            _permit_points(sources),
            POINT_COLUMN,
            lots.drop(PIN),
            "geom",
            study.tolerance_ft,
        )
        .groupBy(PERMIT_NUMBER, "lot")
        .agg(F.min("distance_ft").alias("distance_ft"))
    )
    return fan_out_join(nearby_lots, lots, ["lot"]).select(
        PERMIT_NUMBER, PIN, "distance_ft"
    )


def _permit_points(sources: SourceFolder) -> DataFrame:
    return filter_numbered_permits(sources["permits"]).select(
        PERMIT_NUMBER, POINT_COLUMN
    )


def permit_activity_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total, demolition and construction permit counts per community area and year."""
    sources = SourceFolder(spark, folder)
    points = filter_numbered_permits(sources["permits"]).filter(
        F.col("issue_date").isNotNull()
    )
    points = points.select(
        PERMIT_NUMBER,
        POINT_COLUMN,
        F.year("issue_date").alias("issue_year"),
        is_demolition().alias("demolition"),
        is_new_construction().alias("construction"),
    )
    return (
        join_points_to_areas(
            points,
            POINT_COLUMN,
            sources["community_areas"].filter(F.col("community").isNotNull()),
        )
        .groupBy("community_area", "issue_year", PERMIT_NUMBER)
        .agg(
            F.bool_or("demolition").alias("demolition"),
            F.bool_or("construction").alias("construction"),
        )
        .groupBy("community_area", "issue_year")
        .agg(
            F.count("*").alias("permit_count"),
            F.count_if("demolition").alias("demolition_count"),
            F.count_if("construction").alias("new_construction_count"),
        )
    )


def demolition_hotspots(
    spark: SparkSession,
    folder: str,
    study: Study = Study(),
    link_distance_ft: float = HOTSPOT_LINK_FT,
) -> DataFrame:
    """Group the outcome window's demolition permits into hotspots using single-linkage clustering."""
    demolitions = outcome_permits(SourceFolder(spark, folder)["permits"], study.alone)
    return cluster_by_distance(
        demolitions, PERMIT_NUMBER, POINT_COLUMN, link_distance_ft
    ).toDF(PERMIT_NUMBER, "hotspot_id", "hotspot_size")
