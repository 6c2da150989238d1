"""Heuristic baseline that ranks parcels by the ratio of land value to total assessed value.

A building with a low value relative to its land is a teardown candidate. A ratio of 1 or more means
that there is no building of value left to tear down, so it scores 0, as does a null ratio.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch import reports
from lotwatch.features.columns import LABEL, PIN
from lotwatch.features.table import build_feature_table
from lotwatch.operators import metrics
from lotwatch.operators.quantiles import approx_quantiles
from lotwatch.session import materialize
from lotwatch.sources.tables import SourceFolder
from lotwatch.study import Study


def _load_baseline_scores(
    spark: SparkSession, folder: str, study: Study, columns: Sequence[str] = ()
) -> DataFrame:
    """Return each cohort parcel with its ``score``, its ``label`` and the given feature-table columns."""
    required_columns = list(dict.fromkeys([PIN, LABEL, "land_ratio", *columns]))
    parcels = build_feature_table(
        SourceFolder(spark, folder), study.alone, required_columns
    )
    ratio = F.col("land_ratio")
    scored = parcels.withColumn(
        "score", F.when((ratio > 0) & (ratio < 1), ratio).otherwise(0.0)
    )
    return reports.to_metrics_input(scored, "score")


def _evaluate(
    spark: SparkSession, folder: str, study: Study, wanted: metrics.Metrics
) -> DataFrame:
    return metrics.evaluate(
        _load_baseline_scores(spark, folder, study), metrics.count_metrics() | wanted
    )


def baseline_roc_auc(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Compute the exact ROC-AUC of the land-ratio ranking."""
    metrics_df = _evaluate(spark, folder, study, metrics.roc_auc())
    return metrics_df.select("positive_count", "negative_count", "roc_auc")


def baseline_average_precision(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Compute the exact average precision of the land-ratio ranking."""
    metrics_df = _evaluate(spark, folder, study, metrics.average_precision())
    return metrics_df.select("average_precision", "base_rate", "threshold_count")


def baseline_top_decile_lift(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Compute the lift of the top decile's demolition rate over the cohort base rate."""
    return _evaluate(spark, folder, study, metrics.lift_at(0.90)).select(
        "threshold",
        "top_count",
        "top_rate",
        "base_rate",
        F.col("lift").alias("top_decile_lift"),
    )


def baseline_capture_rate(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Compute the share of all demolitions captured by the top 5% of the ranking."""
    metrics_df = _evaluate(spark, folder, study, metrics.capture_at(0.95))
    return metrics_df.select(
        "threshold", "top_count", "captured_count", "positive_count", "capture_rate"
    )


def baseline_score_separation(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Compare the median scores of demolished and non-demolished parcels."""
    return metrics.evaluate(
        _load_baseline_scores(spark, folder, study), metrics.score_separation()
    )


def baseline_confusion(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Compute the confusion matrix at the decision threshold."""
    return metrics.evaluate_confusion(_load_baseline_scores(spark, folder, study))


def baseline_threshold_curve(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Compute precision, recall and false positive rate at every possible threshold."""
    return metrics.threshold_curve(_load_baseline_scores(spark, folder, study))


def baseline_metrics_by_area(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Evaluate the ranking within each community area."""
    return reports.metrics_by_area(
        _load_baseline_scores(spark, folder, study, ["community_area"]), "score"
    )


def approx_ranking_metrics(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Estimate ROC-AUC to within 0.002, average precision to within 0.005, and the top-5% threshold."""
    scored = materialize(
        _load_baseline_scores(spark, folder, study).select("label", "score")
    )
    threshold = approx_quantiles(scored, "score", {"p95": 0.95}).select("p95").scalar()
    return metrics.estimate_ranking_metrics(scored).select(
        F.col("row_count").alias("parcel_count"),
        "positive_count",
        "roc_auc",
        "average_precision",
        threshold.alias("threshold_p95"),
    )


def baseline_top_parcels(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Return the 500 non-demolished parcels with the highest land-ratio scores."""
    columns = [
        "address",
        "property_class",
        "community_area",
        "land_val",
        "building_val",
    ]
    top_parcels = reports.top_risk_parcels(
        _load_baseline_scores(spark, folder, study, columns), "score"
    )
    return top_parcels.select(PIN, "risk_rank", "score", *columns)


def baseline_review_sample(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Sample demolished parcels across the ranking, plus the ten highest-scoring false positives."""
    sample = reports.validation_sample(
        materialize(_load_baseline_scores(spark, folder, study)), "score"
    )
    return sample.select("sample_order", "sample_type", "pick", PIN, "score")


def top_list_segments(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Break down the top-ranked parcels by community area and by property class."""
    return reports.segment_breakdown(baseline_top_parcels(spark, folder, study))


def top_parcels_per_area(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Return the five highest-risk parcels in each of the three community areas with the most top-ranked parcels."""
    return reports.top_per_area(
        materialize(baseline_top_parcels(spark, folder, study)), "score"
    )


def top_list_vs_cohort(
    spark: SparkSession, folder: str, study: Study = Study()
) -> DataFrame:
    """Compare the top-ranked parcels with the full cohort on land ratio, age, ownership and distress."""
    scored = materialize(
        _load_baseline_scores(spark, folder, study, reports.PROFILE_MEASURES)
    )
    return reports.compare_populations(
        {"top_list": reports.top_risk_parcels(scored, "score"), "cohort": scored}
    )
