"""Reports on scored parcels. Inputs must have ``pin14``, the label and a score column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.features.columns import LABEL, PIN
from lotwatch.operators import metrics
from lotwatch.operators.frames import create_names_df, unpivot_columns, union_all
from lotwatch.operators.ordering import top_categories, top_k
from lotwatch.operators.quantiles import QUARTILES, exact_quantiles
from lotwatch.operators.sampling import SEED, head_middle_tail_sample
from lotwatch.study import Study

TOP_LIST_SIZE = 500
FALSE_POSITIVE_SAMPLE_SIZE = 10
UNKNOWN_SEGMENT = "UNKNOWN"

# Dimensions for segmenting the top-risk parcels, and measures for comparing them with the cohort.
LIST_DIMENSIONS = ("community_area", "property_class")
PROFILE_MEASURES = (
    "land_ratio",
    "building_age",
    "is_llc_owner",
    "is_vacant",
    "in_tax_sale",
)

# Columns reported with each top-risk parcel to help explain its rank.
PARCEL_CONTEXT_COLUMNS = (
    "zone_class",
    "building_age",
    "is_llc_owner",
    "nearby_demo_count_2yr",
)


def top_risk_parcels(
    scored: DataFrame, score_col: str, k: int = TOP_LIST_SIZE
) -> DataFrame:
    """Return the ``k`` highest-scoring undemolished parcels with their ``risk_rank``, breaking ties by PIN."""
    return top_k(
        scored.filter(F.col(LABEL) == 0), k, "risk_rank", [F.desc(score_col), PIN]
    )


def validation_sample(scored: DataFrame, score_col: str, seed: int = SEED) -> DataFrame:
    """Sample demolished parcels from the top, middle and bottom of the ranking, plus the top false positives.

    Adds ``sample_order``, ``sample_type`` and ``pick``. ``scored`` is scanned several times.
    """
    positives = head_middle_tail_sample(
        scored.filter(F.col(LABEL) == 1), PIN, score_col, seed=seed
    )
    false_positives = (
        top_risk_parcels(scored, score_col, FALSE_POSITIVE_SAMPLE_SIZE)
        .drop("risk_rank")
        .withColumn("pick", F.lit("top"))
    )
    order_window = Window.orderBy(F.desc(LABEL), F.desc(score_col), PIN)
    return union_all([positives, false_positives]).withColumns(
        {
            "sample_type": F.when(F.col(LABEL) == 1, "known_demolition").otherwise(
                "false_positive"
            ),
            "sample_order": F.row_number().over(order_window),
        }
    )


def evaluation_report(
    scored: DataFrame,
    score_col: str,
    study: Study,
    threshold: float = metrics.DECISION_THRESHOLD,
) -> DataFrame:
    """Return one row with the study's outcome window, the class balance and all ranking metrics."""
    outcome = study.outcomes[study.snapshot_year]
    counts = metrics.count_metrics()
    metric_exprs = {
        "snapshot_year": F.lit(study.snapshot_year),
        "outcome_start": F.lit(outcome.start),
        "outcome_end": F.lit(outcome.end),
        "parcel_count": counts["row_count"],
        "demolished_count": counts["positive_count"],
        "base_rate": counts["base_rate"],
        "scale_pos_weight": counts["scale_pos_weight"],
        **metrics.roc_auc(),
        **metrics.average_precision(),
        "top_decile_lift": metrics.lift_at(0.90)["lift"],
        **{
            name: metrics.capture_at(0.95)[name]
            for name in ("capture_rate", "captured_count")
        },
        **metrics.score_separation(),
        "decision_threshold": F.lit(threshold),
        **metrics.confusion_metrics(threshold),
    }
    return metrics.evaluate(to_metrics_input(scored, score_col), metric_exprs)


def metrics_by_area(scored: DataFrame, score_col: str) -> DataFrame:
    """Compute parcel and demolition counts, true positives, false positives and ROC-AUC per community area."""
    metrics_input = to_metrics_input(scored, score_col).withColumn(
        "community_area", segment_or_unknown("community_area")
    )
    metric_exprs = (
        metrics.count_metrics() | metrics.confusion_metrics() | metrics.roc_auc()
    )
    return metrics.evaluate(metrics_input, metric_exprs, ["community_area"]).select(
        "community_area",
        F.col("row_count").alias("parcel_count"),
        "positive_count",
        "tp",
        "fp",
        "roc_auc",
    )


def to_metrics_input(scored: DataFrame, score_col: str) -> DataFrame:
    """Add the ``label`` and ``score`` columns that the metrics expect."""
    return scored.withColumns({"label": F.col(LABEL), "score": F.col(score_col)})


def segment_or_unknown(column: str) -> Column:
    return F.coalesce(column, F.lit(UNKNOWN_SEGMENT))


def unpivot_segments(
    df: DataFrame, dimensions: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and ``dimension``, with the dimension's value in ``segment``."""
    return unpivot_columns(
        df,
        keep,
        {name: segment_or_unknown(name) for name in dimensions},
        "dimension",
        "segment",
    )


def segment_breakdown(
    top_parcels: DataFrame, dimensions: Sequence[str] = LIST_DIMENSIONS
) -> DataFrame:
    """Compute ``parcel_count``, ``share`` and ``segment_rank`` per dimension and segment of the top-risk parcels."""
    dimension_window = Window.partitionBy("dimension")
    return (
        unpivot_segments(top_parcels, dimensions)
        .groupBy("dimension", "segment")
        .agg(F.count("*").alias("parcel_count"))
        .withColumn(
            "share",
            F.col("parcel_count") / F.sum("parcel_count").over(dimension_window),
        )
        .withColumn(
            "segment_rank",
            F.row_number().over(
                dimension_window.orderBy(F.desc("parcel_count"), "segment")
            ),
        )
    )


def top_per_area(
    top_parcels: DataFrame,
    score_col: str,
    num_areas: int = 3,
    k: int = 5,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` parcels in each of the ``num_areas`` community areas with the most top-risk parcels."""
    top_areas = top_categories(top_parcels, "community_area", num_areas).toDF(
        "community_area", "area_count", "area_rank"
    )
    area_window = Window.partitionBy("community_area").orderBy("risk_rank")
    return (
        top_parcels.join(top_areas, "community_area")
        .withColumn("rank_in_area", F.row_number().over(area_window))
        .filter(F.col("rank_in_area") <= k)
        .select(
            PIN,
            "community_area",
            "area_rank",
            "area_count",
            "rank_in_area",
            "risk_rank",
            "address",
            score_col,
            *keep,
        )
    )


def compare_populations(
    populations: Mapping[str, DataFrame], measures: Sequence[str] = PROFILE_MEASURES
) -> DataFrame:
    """Compute the count, mean and exact quartiles per ``population`` and ``measure``."""
    measure_exprs = {name: F.col(name).cast("double") for name in measures}
    unpivoted = union_all(
        unpivot_columns(df, [], measure_exprs, "measure", "value").withColumn(
            "population", F.lit(name)
        )
        for name, df in populations.items()
    )
    keys = ["population", "measure"]
    return (
        create_names_df(unpivoted, "population", list(populations))
        .withColumn("measure", F.explode(F.lit(list(measures))))
        .join(exact_quantiles(unpivoted, "value", QUARTILES, keys), keys, "left")
        .fillna({"value_count": 0})
    )


def area_profile(scored: DataFrame, top_parcels: DataFrame) -> DataFrame:
    """Compute parcel counts, demolition counts and top-risk parcel statistics per community area."""
    area = segment_or_unknown("community_area").alias("community_area")
    flags = {
        "corporate_count": "is_llc_owner",
        "vacant_count": "is_vacant",
        "forfeited_count": "in_tax_sale",
    }
    cohort_stats = scored.groupBy(area).agg(
        F.count("*").alias("cohort_count"),
        F.count_if(F.col(LABEL) == 1).alias("demolished_count"),
    )
    # There are few top-risk parcels, so Spark's built-in exact median is cheap enough.
    top_stats = top_parcels.groupBy(area).agg(
        F.count("*").alias("listed_count"),
        *(F.count_if(F.col(flag) == 1).alias(name) for name, flag in flags.items()),
        F.median("building_age").alias("median_building_age"),
        F.median("land_ratio").alias("median_land_ratio"),
    )
    return cohort_stats.join(top_stats, "community_area", "left").fillna(
        0, ["listed_count", *flags]
    )
