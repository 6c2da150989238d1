"""Tests for ranks, quantiles, metrics and sampling, using cluster-like plans so that groups span multiple tasks."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from lotwatch.operators import metrics, ordering, sampling
from lotwatch.operators.quantiles import exact_quantiles
from lotwatch.plans import baseline, market, sql
from tests import brute_force
from tests.helpers import assert_same_rows, collect_sorted_rows, run_sql

SCORED_SCHEMA = "label int, score double"


def all_metrics() -> metrics.Metrics:
    ranking_metrics = (
        metrics.roc_auc()
        | metrics.average_precision()
        | metrics.lift_at()
        | metrics.capture_at()
    )
    return (
        metrics.count_metrics()
        | ranking_metrics
        | metrics.score_separation()
        | metrics.confusion_metrics()
    )


def random_scores(count: int, digits: int) -> list[tuple[int, float]]:
    rng = random.Random(6)
    scores = (rng.random() ** 3 for _ in range(count))
    return [(int(rng.random() < score), round(score, digits)) for score in scores]


def assert_estimates_quantile(estimate: float, values: list[float], q: float) -> None:
    assert sum(value < estimate for value in values) <= (q + 0.001) * len(values) + 1
    assert sum(value <= estimate for value in values) >= (q - 0.001) * len(values) - 1


def test_ranks_are_consecutive_across_partitions(spark, like_a_cluster):
    df = spark.range(300).select(
        "id", F.when(F.col("id") % 3 > 0, "large").alias("group")
    )
    ranked_df = ordering.with_rank(df, "rank", [F.desc("id")], ["group"])
    ids_by_group = {
        group: [i for i in range(299, -1, -1) if bool(i % 3) == group]
        for group in (False, True)
    }
    assert collect_sorted_rows(ranked_df, "id", "rank") == [
        (i, ids_by_group[bool(i % 3)].index(i) + 1) for i in range(300)
    ]


def test_exact_quantiles_match_numpy_interpolation(spark, like_a_cluster):
    rng = random.Random(7)
    groups = {
        "hot": [float(rng.choice([0, 0, rng.randrange(-99, 99)])) for _ in range(600)],
        None: [1.0, 2.0, 3.0, 10.0],
        "single": [0.1],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    quantiles = {"low": 0.0, "p25": 0.25, "median": 0.5, "p99": 0.99, "high": 1.0}
    actual_df = exact_quantiles(
        spark.createDataFrame(rows, "name string, value double"),
        "value",
        quantiles,
        ["name"],
    )
    expected = [
        (name, len(v), np.mean(v), *np.quantile(v, list(quantiles.values())))
        for name, v in groups.items()
    ]
    assert_same_rows(collect_sorted_rows(actual_df), expected)


def test_metrics_match_known_values_with_tied_scores(spark, like_a_cluster):
    labels = [1, 0, 1, 0, 1, 0, 0, 0, 1, 0]
    scores = [0.9, 0.9, 0.7, 0.5, 0.5, 0.3, 0.15, 0.1, 0.1, 0.05]
    actual = metrics.evaluate(
        spark.createDataFrame(list(zip(labels, scores)), SCORED_SCHEMA), all_metrics()
    ).first()
    assert (actual.roc_auc, actual.average_precision) == pytest.approx(
        (0.6875, 0.552778), abs=1e-6
    )
    assert (actual.lift, actual.capture_rate, actual.top_count) == pytest.approx(
        (1.25, 0.25, 2)
    )
    assert (actual.median_positive, actual.median_negative) == pytest.approx(
        (0.6, 0.225)
    )
    assert (actual.tn, actual.fp, actual.fn, actual.tp) == (2, 4, 1, 3)


def test_metrics_match_brute_force(spark, like_a_cluster):
    scored_rows = random_scores(700, digits=2)
    actual = metrics.evaluate(
        spark.createDataFrame(scored_rows, SCORED_SCHEMA), all_metrics()
    ).first()
    labels, scores = map(np.array, zip(*scored_rows))
    assert actual.roc_auc == pytest.approx(brute_force.roc_auc(scored_rows))
    assert actual.average_precision == pytest.approx(
        brute_force.average_precision(scored_rows)
    )
    assert actual.lift == pytest.approx(
        labels[scores >= np.quantile(scores, 0.9)].mean() / labels.mean()
    )
    assert actual.captured_count == labels[scores >= np.quantile(scores, 0.95)].sum()


def test_metrics_handle_single_class_input(spark):
    actual = metrics.evaluate(
        spark.createDataFrame([(0, 0.2), (0, 0.4)], SCORED_SCHEMA), all_metrics()
    ).first()
    assert (
        actual.roc_auc,
        actual.average_precision,
        actual.separation_ratio,
        actual.scale_pos_weight,
    ) == (None,) * 4
    assert (actual.lift, actual.capture_rate, actual.tp, actual.fp) == (0, 0, 0, 2)


@pytest.mark.parametrize("squeeze", [1.0, 1e-5, 1e-12])
def test_estimated_metrics_stay_within_tolerance_across_score_scales(spark, squeeze):
    scored_rows = [
        (label, score * squeeze) for label, score in random_scores(700, digits=6)
    ]
    actual = metrics.estimate_ranking_metrics(
        spark.createDataFrame(scored_rows, SCORED_SCHEMA)
    ).first()
    assert actual.roc_auc == pytest.approx(brute_force.roc_auc(scored_rows), abs=0.002)
    assert actual.average_precision == pytest.approx(
        brute_force.average_precision(scored_rows), abs=0.005
    )


def test_approx_ranking_metrics_are_within_tolerance(spark, either_place):
    _, scored_rows = run_sql(
        either_place,
        f"SELECT positive::INT, score FROM ({sql.build_statement('land_ratio_scores')})",
    )
    actual = baseline.approx_ranking_metrics(spark, either_place).first()
    assert (actual.parcel_count, actual.positive_count) == (
        len(scored_rows),
        sum(label for label, _ in scored_rows),
    )
    assert actual.roc_auc == pytest.approx(brute_force.roc_auc(scored_rows), abs=0.002)
    assert actual.average_precision == pytest.approx(
        brute_force.average_precision(scored_rows), abs=0.005
    )
    assert_estimates_quantile(
        actual.threshold_p95, [score for _, score in scored_rows], 0.95
    )


def test_approx_land_ratio_trend_is_within_tolerance(spark, either_place):
    trend_rows = market.approx_land_ratio_trend(spark, either_place).collect()
    assert sorted(row.snapshot_year for row in trend_rows) == list(range(2018, 2026))
    for year, count, *estimates in trend_rows:
        _, ratios = run_sql(
            either_place,
            f"""SELECT arg_max_null(land_val / nullif(total_val, 0), assessment_year) AS ratio
                FROM ({sql.build_statement("yearly_assessments")}) JOIN ({sql.build_statement("active_parcels")}) USING (pin14)
                WHERE assessment_year <= {year} AND property_class LIKE '2%'
                GROUP BY pin14 HAVING ratio BETWEEN 0 AND 1""",
        )
        assert count == len(ratios)
        for estimate, q in zip(estimates, (0.25, 0.5, 0.75), strict=True):
            assert_estimates_quantile(estimate, [ratio for (ratio,) in ratios], q)


@pytest.mark.parametrize("positives, sampled_negatives", [(0, 0), (7, 70), (50, 250)])
def test_downsampling_is_exact_and_independent_of_partitioning(
    spark, like_a_cluster, positives, sampled_negatives
):
    df = spark.range(300).withColumn("label", (F.col("id") < positives).cast("int"))
    actual = collect_sorted_rows(sampling.downsample_negatives(df, "id", "label"))
    assert Counter(label for _, label, is_sampled in actual if is_sampled) == Counter(
        {1: positives, 0: sampled_negatives}
    )
    assert actual == collect_sorted_rows(
        sampling.downsample_negatives(df.repartition(3), "id", "label")
    )


@pytest.mark.parametrize("count", [0, 29, 30, 100])
def test_head_middle_tail_sample(spark, count):
    df = spark.range(count).withColumn("score", -F.floor(F.col("id") / 4))
    sample = collect_sorted_rows(
        sampling.head_middle_tail_sample(df, "id", "score"), "id", "pick"
    )
    if count < 30:
        assert sample == [(i, "all") for i in range(count)]
    else:
        assert sample[:15] == [(i, "top") for i in range(15)]
        assert [stratum for _, stratum in sample[15:25]] == ["middle"] * 10
        assert sample[25:] == [(i, "bottom") for i in range(count - 5, count)]


def test_review_sample_follows_score_ranking(spark, city):
    ranking_sql = f"SELECT pin14, positive FROM ({sql.build_statement('land_ratio_scores')}) ORDER BY score DESC, pin14"
    _, ranked_rows = run_sql(city, ranking_sql)
    positives, negatives = (
        [pin for pin, is_positive in ranked_rows if is_positive == label]
        for label in (True, False)
    )

    positions, categories, _, pins, _ = zip(
        *collect_sorted_rows(baseline.baseline_review_sample(spark, city))
    )
    assert positions == tuple(range(1, 41))
    assert categories == ("known_demolition",) * 30 + ("false_positive",) * 10
    middle_pins = [pin for pin in positives[15:-5] if pin in pins]
    assert list(pins) == positives[:15] + middle_pins + positives[-5:] + negatives[:10]
