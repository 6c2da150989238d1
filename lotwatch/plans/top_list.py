"""Profiles and feature attributions for the parcels that the trained model ranks as highest risk."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch import reports
from lotwatch.features.cohort import is_residential
from lotwatch.features.columns import FEATURE_TABLE_COLUMNS, PIN, PROBABILITY
from lotwatch.features.table import build_feature_table
from lotwatch.model.attribution import top_contributing_features
from lotwatch.model.growth import BoostSettings
from lotwatch.plans.modelling import train_model
from lotwatch.session import materialize
from lotwatch.sources.tables import SourceFolder
from lotwatch.study import Study


def model_top_list_profile(
    spark: SparkSession,
    folder: str,
    study: Study = Study(),
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Profile the top-risk parcels by community area to show where each risk factor is concentrated."""
    model, features = train_model(spark, folder, study, settings)
    return reports.area_profile(
        features, reports.top_risk_parcels(model.score(features), PROBABILITY)
    )


def model_top_list_segments(
    spark: SparkSession,
    folder: str,
    study: Study = Study(),
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Break down the top-risk parcels by community area and by property class."""
    model, features = train_model(spark, folder, study, settings)
    return reports.segment_breakdown(
        reports.top_risk_parcels(model.score(features), PROBABILITY)
    )


def model_top_parcels_per_area(
    spark: SparkSession,
    folder: str,
    study: Study = Study(),
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Return the top five parcels, with context columns, in each of the three areas with the most top-risk parcels."""
    model, features = train_model(spark, folder, study, settings, FEATURE_TABLE_COLUMNS)
    top_parcels = materialize(
        reports.top_risk_parcels(model.score(features), PROBABILITY)
    )
    return reports.top_per_area(
        top_parcels, PROBABILITY, keep=reports.PARCEL_CONTEXT_COLUMNS
    )


def model_top_list_vs_cohort(
    spark: SparkSession,
    folder: str,
    study: Study = Study(),
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Compare the top-risk parcels with the full cohort on land ratio, age, ownership and distress.

    The ``all_homes`` population contains every mapped residential parcel, including condominium units.
    """
    model, features = train_model(spark, folder, study, settings)
    top_parcels = reports.top_risk_parcels(model.score(features), PROBABILITY)
    columns = ["property_class", *reports.PROFILE_MEASURES]
    with_condos = build_feature_table(
        SourceFolder(spark, folder), replace(study.alone, include_condos=True), columns
    )
    populations = {
        "top_list": top_parcels,
        "cohort": features,
        "all_homes": with_condos.filter(is_residential()),
    }
    return reports.compare_populations(populations)


def top_list_reasons(
    spark: SparkSession,
    folder: str,
    study: Study = Study(),
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Return the three features that increase each top-risk parcel's score the most."""
    model, features = train_model(spark, folder, study, settings)
    top_parcels = materialize(
        reports.top_risk_parcels(model.score(features), PROBABILITY)
    )
    reasons = top_contributing_features(
        model.explain(features, top_parcels, used_only=True), PIN, model.used_names
    )
    return top_parcels.select(PIN, "risk_rank", PROBABILITY).join(reasons, PIN)


def validation_sample_by_area(
    spark: SparkSession,
    folder: str,
    study: Study = Study(),
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Summarise the validation sample's known demolitions and false positives by community area."""
    model, features = train_model(spark, folder, study, settings)
    return (
        reports.validation_sample(materialize(model.score(features)), PROBABILITY)
        .groupBy(
            "sample_type",
            reports.segment_or_unknown("community_area").alias("community_area"),
        )
        .agg(
            F.count("*").alias("parcel_count"),
            F.median(PROBABILITY).alias("median_probability"),
        )
    )
