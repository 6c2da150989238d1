"""Ranking metrics for imbalanced binary classification.

Functions take rows with a 0/1 ``label`` and a non-null ``score``. Before sorting, the rows are
aggregated into a *score table* with one row per distinct score. Every exact metric is an aggregate
over that table, so any combination of metrics needs only one pass over the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.operators.ordering import with_running_totals
from lotwatch.operators.quantiles import value_at_position, quantile, quantile_position
from lotwatch.session import materialize

DECISION_THRESHOLD = 0.15
MIN_DENOMINATOR = 1e-9

# Aggregate expressions over a score table, keyed by output column name.
Metrics = dict[str, Column]


def class_balance(labelled: DataFrame, label: str = "label") -> DataFrame:
    """Return one row with the class counts, base rate and positive class weight that balances the classes."""
    row_count = F.count("*")
    positives = F.count_if(F.col(label) == 1)
    negatives = F.count_if(F.col(label) == 0)
    return labelled.agg(
        row_count.alias("row_count"),
        positives.alias("positive_count"),
        negatives.alias("negative_count"),
        F.try_divide(positives, row_count).alias("base_rate"),
        F.try_divide(negatives, positives).alias("scale_pos_weight"),
    )


def build_score_table(
    predictions: DataFrame, by: Sequence[str] = (), extras: Sequence[Column] = ()
) -> DataFrame:
    """Count ``positives``, ``negatives``, ``rows`` and ``steps`` (always 1) per group and distinct score.

    Each count also gets a running total in ascending score order and a group total.
    """
    counts = predictions.groupBy(*by, "score").agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count("*").alias("rows"),
        F.lit(1).alias("steps"),
        *extras,
    )
    score_table = with_running_totals(
        counts, by, ["score"], ["positives", "rows", "steps"]
    )
    return score_table.withColumns(
        {
            f"{prefix}negatives": F.col(f"{prefix}rows") - F.col(f"{prefix}positives")
            for prefix in ("", "running_", "total_")
        }
    )


def evaluate(
    predictions: DataFrame, metrics: Metrics, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with the given metrics, such as ``count_metrics() | roc_auc()``."""
    columns = [metric.alias(name) for name, metric in metrics.items()]
    return build_score_table(predictions, by).groupBy(*by).agg(*columns)


def count_metrics() -> Metrics:
    """Return the ``class_balance`` metrics and the number of distinct scores."""
    return {
        "row_count": _total("rows"),
        "positive_count": _total("positives"),
        "negative_count": _total("negatives"),
        "threshold_count": _total("steps"),
        "base_rate": F.try_divide(_total("positives"), _total("rows")),
        "scale_pos_weight": F.try_divide(_total("negatives"), _total("positives")),
    }


def roc_auc() -> Metrics:
    """Return ROC AUC: the fraction of (positive, negative) pairs ranked correctly, counting ties as half."""
    negatives_below = F.col("running_negatives") - F.col("negatives") / 2
    return {
        "roc_auc": F.try_divide(
            F.sum(F.col("positives") * negatives_below), _pair_count()
        )
    }


def average_precision() -> Metrics:
    """Return the mean precision over distinct scores, weighted by the gain in recall, without interpolation."""
    precision = _count_at_or_above_score("positives") / _count_at_or_above_score("rows")
    return {"average_precision": _mean_over_positives(precision)}


def lift_at(q: float = 0.90) -> Metrics:
    """Return the lift over the base rate for scores at or above quantile ``q``, including ties."""
    top_rate = F.try_divide(
        _count_at_or_above_quantile("positives", q),
        _count_at_or_above_quantile("rows", q),
    )
    return {
        "threshold": quantile("score", q),
        "top_count": _count_at_or_above_quantile("rows", q),
        "top_rate": top_rate,
        "lift": F.coalesce(
            F.try_divide(top_rate, count_metrics()["base_rate"]), F.lit(0.0)
        ),
    }


def capture_at(q: float = 0.95) -> Metrics:
    """Return the capture rate (recall) for scores at or above quantile ``q``, including ties."""
    captured_count = _count_at_or_above_quantile("positives", q)
    return {
        "threshold": quantile("score", q),
        "top_count": _count_at_or_above_quantile("rows", q),
        "captured_count": captured_count,
        "capture_rate": F.coalesce(
            F.try_divide(captured_count, _total("positives")), F.lit(0.0)
        ),
    }


def score_separation() -> Metrics:
    """Return the median score of each class and the ratio between them."""
    median_positive = quantile("score", 0.5, "positives")
    median_negative = quantile("score", 0.5, "negatives")
    denominator = F.when(median_negative < MIN_DENOMINATOR, MIN_DENOMINATOR).otherwise(
        median_negative
    )
    return {
        "median_positive": median_positive,
        "median_negative": median_negative,
        "separation_ratio": median_positive / denominator,
    }


def confusion_metrics(threshold: float = DECISION_THRESHOLD) -> Metrics:
    """Return the confusion matrix counts, predicting positive for scores at or above ``threshold``."""
    predicted_positive = F.col("score") >= threshold
    return {
        "tn": _total(F.when(~predicted_positive, F.col("negatives"))),
        "fp": _total(F.when(predicted_positive, F.col("negatives"))),
        "fn": _total(F.when(~predicted_positive, F.col("positives"))),
        "tp": _total(F.when(predicted_positive, F.col("positives"))),
    }


def evaluate_confusion(
    predictions: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute ``confusion_metrics`` directly, without building a score table or sorting."""
    label = F.col("label").cast("long")
    class_indicators = predictions.select(
        "score", label.alias("positives"), (1 - label).alias("negatives")
    )
    return class_indicators.agg(
        *(count.alias(name) for name, count in confusion_metrics(threshold).items())
    )


def threshold_curve(predictions: DataFrame) -> DataFrame:
    """Return precision, recall and false positive rate using each distinct score as the threshold."""
    tp = _count_at_or_above_score("positives")
    fp = _count_at_or_above_score("negatives")
    return build_score_table(predictions).select(
        _count_at_or_above_score("steps").alias("threshold_rank"),
        F.col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        (tp / (tp + fp)).alias("precision"),
        F.try_divide(tp, F.col("total_positives")).alias("recall"),
        F.try_divide(fp, F.col("total_negatives")).alias("false_positive_rate"),
    )


def estimate_ranking_metrics(
    predictions: DataFrame,
    auc_tolerance: float = 0.002,
    precision_tolerance: float = 0.005,
    bin_widths: Sequence[float] = (2.0**-16, 2.0**-28),
) -> DataFrame:
    """Return one row of ``count_metrics``, ``roc_auc`` and ``average_precision`` from binned scores.

    Binning reduces the shuffle to the number of bins. Only the order within a bin is lost, so error
    bounds can be computed from the bins. If a bound exceeds its tolerance, the next bin width is
    tried, with exact scores as the final fallback. ``predictions`` is read once per attempt.
    """
    metrics = count_metrics() | roc_auc() | average_precision()
    del metrics["threshold_count"]
    has_mixed_scores = (
        (F.min("exact_score") < F.max("exact_score")).cast("int").alias("mixed")
    )

    positives = F.col("positives")
    negatives = F.col("negatives")
    tp = _count_at_or_above_score("positives")
    fp = _count_at_or_above_score("negatives")
    best_precision = F.try_divide(tp, tp + fp - negatives)
    worst_precision = (tp - positives + 1) / (tp - positives + 1 + fp)
    auc_error_bound = F.try_divide(
        F.sum(F.col("mixed") * positives * (negatives / 2)), _pair_count()
    )
    precision_error_bound = _mean_over_positives(
        F.col("mixed") * (best_precision - worst_precision)
    )
    exceeds_tolerance = (auc_error_bound > auc_tolerance) | (
        precision_error_bound > precision_tolerance
    )

    for width in bin_widths:
        binned = predictions.select(
            "label",
            F.col("score").alias("exact_score"),
            F.rint(F.col("score") / width).alias("score"),
        )
        estimate = materialize(
            build_score_table(binned, extras=[has_mixed_scores]).agg(
                exceeds_tolerance.alias("too_coarse"),
                *(m.alias(name) for name, m in metrics.items()),
            )
        )
        if not estimate.first().too_coarse:
            return estimate.drop("too_coarse")
    return evaluate(predictions, metrics)


def _total(count_column: Column | str) -> Column:
    return F.coalesce(F.sum(count_column), F.lit(0))


def _pair_count() -> Column:
    # Cast to double because the pair count can overflow a long with billions of rows.
    return _total("positives").cast("double") * _total("negatives")


def _mean_over_positives(value: Column) -> Column:
    return F.try_divide(F.sum(F.col("positives") * value), _total("positives"))


def _count_at_or_above_score(count_column: str) -> Column:
    """Sum ``count_column`` over the current score and all higher scores."""
    return (
        F.col(f"total_{count_column}")
        - F.col(f"running_{count_column}")
        + F.col(count_column)
    )


def _count_at_or_above_quantile(count_column: str, q: float) -> Column:
    """Sum ``count_column`` over all scores at or above quantile ``q``."""
    return F.coalesce(
        value_at_position(
            _count_at_or_above_score(count_column), F.ceil(quantile_position(q))
        ),
        F.lit(0),
    )
