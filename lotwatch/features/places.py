"""Assign parcels to zoning districts and community areas by spatially joining on their centroids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.features.columns import PIN
from lotwatch.functions.numbers import nan_to_null
from lotwatch.operators.frames import skew_join
from lotwatch.operators.spatial import contains_join, intersects_join, with_centroid


def centroids(parcels: DataFrame) -> DataFrame:
    """Return ``pin14`` and ``centroid`` for parcels whose geometry has a non-zero area."""
    return with_centroid(parcels.select(PIN, "geom_2025"), "geom_2025")


def assign_zoning(
    points: DataFrame, districts: DataFrame, lookup: DataFrame, key: str = PIN
) -> DataFrame:
    """Return ``zone_class`` and ``max_far`` (maximum floor-area ratio) per ``key`` whose ``centroid`` is in a district.

    If the centroid intersects several districts, pick the highest ``max_far``, then the lowest-sorting ``zone_class``.
    """
    far_by_zone = lookup.groupBy("zone_class").agg(
        F.max(nan_to_null("far")).alias("max_far")
    )
    zones = skew_join(
        districts.select("zone_class", "geom"), far_by_zone, ["zone_class"], "left"
    )
    max_far = F.col("max_far")
    zone_class = F.col("zone_class")
    sort_key = F.struct(
        max_far.isNull(), -max_far, zone_class.isNull(), zone_class, max_far
    )
    return (
        intersects_join(points, "centroid", zones, "geom")
        .groupBy(key)
        .agg(F.min(sort_key).alias("best"))
        .select(key, "best.zone_class", "best.max_far")
    )


def join_points_to_areas(
    points: DataFrame, point_col: str, areas: DataFrame
) -> DataFrame:
    """Join each point to every area that strictly contains it, adding the area name as ``community_area``."""
    area_geometries = areas.select(F.col("community").alias("community_area"), "geom")
    return contains_join(points, point_col, area_geometries, "geom")


def assign_area(points: DataFrame, areas: DataFrame, key: str = PIN) -> DataFrame:
    """Return ``community_area`` per ``key`` whose ``centroid`` is inside an area, breaking ties by ascending name."""
    matches = join_points_to_areas(points, "centroid", areas)
    return matches.groupBy(key).agg(F.min("community_area").alias("community_area"))
