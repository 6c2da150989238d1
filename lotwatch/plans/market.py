"""Distributions of value, density and demolition across the city."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.features.assessments import residential_land_ratios
from lotwatch.features.columns import LABEL
from lotwatch.features.table import build_feature_table
from lotwatch.operators.quantiles import QUARTILES, approx_quantiles, exact_quantiles
from lotwatch.operators.temporal import SNAPSHOT_YEAR
from lotwatch.reports import unpivot_segments
from lotwatch.session import materialize
from lotwatch.sources.tables import SourceFolder
from lotwatch.study import Study

TREND_YEARS = tuple(range(2018, 2026))


def land_ratio_profile(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Compute the exact quartiles, minimum and maximum of the land ratio for residential parcels."""
    sources = SourceFolder(spark, folder)
    ratios = residential_land_ratios(
        sources["parcels"], sources["assessed_values"], study.alone
    )
    quantiles = {"min": 0.0, **QUARTILES, "max": 1.0}
    profile = exact_quantiles(ratios, "land_ratio", quantiles)
    return profile.select(*quantiles, F.col("value_count").alias("parcel_count"))


def approx_land_ratio_trend(
    spark: SparkSession,
    folder: str,
    study: Study = Study(),
    years: Sequence[int] = TREND_YEARS,
) -> DataFrame:
    """Estimate the quartiles of the residential land ratio for each year, in one scan and without a sort."""
    sources = SourceFolder(spark, folder)
    multi_year_study = replace(study, snapshot_year=years[0], other_years=tuple(years))
    ratios = residential_land_ratios(
        sources["parcels"], sources["assessed_values"], multi_year_study
    )
    trend = approx_quantiles(ratios, "land_ratio", QUARTILES, [SNAPSHOT_YEAR])
    return trend.withColumnRenamed("value_count", "parcel_count")


def underbuilt_by_zone(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Compute the median underbuilt ratio and total unused allowable floor area per zone class."""
    zone_columns = ["zone_class", "max_far"]
    columns = [*zone_columns, "underbuilt_ratio", "char_bldg_sf", "char_land_sf"]
    parcels = build_feature_table(SourceFolder(spark, folder), study.alone, columns)
    unused_floor_area = F.greatest(
        F.col("max_far") * F.col("char_land_sf") - F.col("char_bldg_sf"), F.lit(0.0)
    )
    return exact_quantiles(
        parcels.withColumn("unused_floor_sf", unused_floor_area),
        "underbuilt_ratio",
        {"median_underbuilt_ratio": 0.5},
        by=zone_columns,
        sums=["unused_floor_sf"],
    ).select(
        *zone_columns,
        F.col("value_count").alias("parcel_count"),
        "median_underbuilt_ratio",
        "unused_floor_sf",
    )


def sale_ratio_by_class(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Compare sale prices with assessed values, by property class and year of sale."""
    group_keys = ["property_class", "sale_year"]
    ratio_column = "sale_price_to_assessed_ratio"
    sale_ratios = build_feature_table(
        SourceFolder(spark, folder), study.alone, [*group_keys, ratio_column]
    )
    quartiles = {f"ratio_{name}": q for name, q in QUARTILES.items()}
    return exact_quantiles(sale_ratios, ratio_column, quartiles, group_keys).select(
        "property_class",
        F.col("sale_year").cast("int"),
        F.col("value_count").alias("parcel_count"),
        *quartiles,
    )


def demolition_rate_by_segment(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Compute the observed demolition rate by community area, zone, property class and wall type."""
    dimensions = ["community_area", "zone_class", "property_class", "char_ext_wall"]
    parcels = build_feature_table(
        SourceFolder(spark, folder), study.alone, [*dimensions, LABEL]
    )
    segments = materialize(
        unpivot_segments(parcels, dimensions, [LABEL])
        .groupBy("dimension", "segment")
        .agg(
            F.count("*").alias("parcel_count"),
            F.count_if(F.col(LABEL) == 1).alias("demolished_count"),
        )
    )
    rate = F.col("demolished_count") / F.col("parcel_count")
    base_rate = segments.agg(F.sum("demolished_count") / F.sum("parcel_count")).scalar()
    return segments.withColumns(
        {
            "demolition_rate": rate,
            "lift": F.coalesce(F.try_divide(rate, base_rate), F.lit(0.0)),
        }
    )
