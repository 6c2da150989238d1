"""Tests for the demolition model: invariants on dirty data, and accuracy on the sample city with default settings."""

from __future__ import annotations

import math
import weakref
from collections import Counter
from datetime import date
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.features.columns import LABEL, NUMERIC_FEATURES, PIN, PROBABILITY
from lotwatch.model.encoding import Encoder
from lotwatch.model.profiles import PROFILE_FEATURES, cluster_demolition_profiles
from lotwatch.model.risk import RiskModel
from lotwatch.plans import modelling, sql
from tests import brute_force
from tests.helpers import FEW_TREES, collect_sorted_rows


@pytest.fixture(scope="module")
def features(town_features) -> DataFrame:
    return town_features


@pytest.fixture(scope="module")
def model(features) -> RiskModel:
    return RiskModel.train(features, FEW_TREES)


@pytest.fixture(scope="module")
def scores(model, features) -> dict[str, float]:
    return dict(collect_sorted_rows(model.score(features), PIN, PROBABILITY))


@pytest.fixture(scope="module")
def large_city(data_dir) -> str:
    """Return the path to a dataset with enough demolitions for meaningful held-out metrics."""
    return str(data_dir / "sf0.1")


def test_training_is_deterministic_and_fits_labels(spark, town, scores):
    scored_rows = collect_sorted_rows(
        modelling.model_parcel_scores(spark, town, settings=FEW_TREES)
    )
    assert {pin: probability for pin, _, probability in scored_rows} == scores
    assert brute_force.roc_auc([row[1:] for row in scored_rows]) > 0.80


def test_save_and_load_preserves_scores(spark, model, features, scores, tmp_path):
    model.save(spark, f"{tmp_path}/new/model.json")
    reloaded = RiskModel.load(spark, f"{tmp_path}/new/model.json")
    assert reloaded.encoder == model.encoder
    assert (
        dict(
            collect_sorted_rows(reloaded.score(features.drop(LABEL)), PIN, PROBABILITY)
        )
        == scores
    )


def test_encoder_handles_nulls_and_unseen_categories_using_training_data(spark):
    def create_parcels_df(*rows):
        schema = "land_ratio double, community_area string, property_class string, char_ext_wall string"
        df = spark.createDataFrame(rows, schema)
        return df.withColumns(
            {name: F.lit(None).cast("double") for name in NUMERIC_FEATURES[1:]}
        )

    training_rows = [
        (1.0, "B", "2-01", "Brick"),
        (2.0, None, "2-01", "BRICK"),
        (3.0, "É", "2-01", None),
        (10.0, "B", "2-01", None),
    ]
    encoder = Encoder.fit(create_parcels_df(*training_rows))
    assert encoder.feature_names[20:] == [
        "ca_B",
        "ca_OTHER",
        "ca_É",
        "pc_2-01",
        "ew_BRICK",
        "ew_Brick",
        "ew_UNKNOWN",
    ]

    unseen, known = (
        create_parcels_df((None, "New", "2-02", "Glass"), (7.0, "É", "2-01", None))
        .select(encoder.vector)
        .collect()
    )
    assert unseen[0] == [2.5] + [0] * 19 + [0, 1, 0, 0, 0, 0, 0]
    assert known[0] == [7.0] + [0] * 19 + [0, 0, 1, 1, 0, 0, 1]


def test_attributions_sum_to_log_odds(spark, town, model, scores):
    attributions = modelling.parcel_attributions(
        spark, town, settings=FEW_TREES
    ).collect()
    assert {row.pin14: row.demolition_probability for row in attributions} == scores
    assert len({row.base_value for row in attributions}) == 1
    for row in attributions:
        assert len(row.contributions) == len(model.encoder.feature_names)
        assert row.base_value + sum(row.contributions) == pytest.approx(
            row.log_odds, abs=1e-9
        )


def test_boosting_reduces_loss(spark, town, scores):
    progress = collect_sorted_rows(
        modelling.boosting_progress(spark, town),
        "tree_count",
        "parcel_count",
        "weighted_loss",
    )
    assert [row[:2] for row in progress] == [
        (count, len(scores)) for count in range(1, 501)
    ]
    assert 0 < progress[-1][2] < progress[0][2] < math.log(2)


def test_out_of_fold_auc_is_in_expected_range(spark, large_city):
    scored_rows = collect_sorted_rows(
        modelling.out_of_fold_scores(spark, large_city), LABEL, PROBABILITY
    )
    assert 0.70 < brute_force.roc_auc(scored_rows) < 0.95


def test_in_sample_auc_is_high_and_exceeds_held_out_auc(spark, city):
    boosting_auc, logistic_auc = (
        brute_force.roc_auc(collect_sorted_rows(query(spark, city), LABEL, PROBABILITY))
        for query in (modelling.model_parcel_scores, modelling.logistic_baseline_scores)
    )
    assert boosting_auc > 0.80 and logistic_auc > 0.75
    assert (
        0.5
        < modelling.held_out_metrics_report(spark, city).first().roc_auc
        < boosting_auc
    )


def test_held_out_metrics_match_brute_force(spark, city):
    scored_rows = collect_sorted_rows(
        modelling.out_of_fold_scores(spark, city, settings=FEW_TREES),
        LABEL,
        PROBABILITY,
    )
    positive = np.array(scored_rows)[:, 0] == 1
    p = np.array(scored_rows)[:, 1]
    captured_count = positive[p >= np.quantile(p, 0.95)].sum()
    predicted_positive = p >= 0.15
    report = (
        modelling.held_out_metrics_report(spark, city, settings=FEW_TREES)
        .first()
        .asDict()
    )
    assert (report.pop("outcome_start"), report.pop("outcome_end")) == (
        date(2024, 1, 1),
        date(2026, 12, 31),
    )
    assert report == pytest.approx(
        {
            "snapshot_year": 2023,
            "parcel_count": len(p),
            "demolished_count": positive.sum(),
            "base_rate": positive.mean(),
            "scale_pos_weight": (~positive).sum() / positive.sum(),
            "roc_auc": brute_force.roc_auc(scored_rows),
            "average_precision": brute_force.average_precision(scored_rows),
            "top_decile_lift": positive[p >= np.quantile(p, 0.9)].mean()
            / positive.mean(),
            "capture_rate": captured_count / positive.sum(),
            "captured_count": captured_count,
            "median_positive": np.median(p[positive]),
            "median_negative": np.median(p[~positive]),
            "separation_ratio": np.median(p[positive]) / np.median(p[~positive]),
            "decision_threshold": 0.15,
            **dict(
                zip(
                    ("tn", "fp", "fn", "tp"),
                    np.bincount(2 * positive + predicted_positive, minlength=4),
                )
            ),
        }
    )


def test_calibrated_probabilities_match_isotonic_regression(spark, city):
    rows = sorted(
        collect_sorted_rows(
            modelling.calibrated_parcel_risk(spark, city, settings=FEW_TREES),
            PROBABILITY,
            LABEL,
            "calibrated_probability",
        )
    )
    pools = []
    for _, tied_rows in groupby(rows, key=lambda row: row[0]):
        pools.append([label for _, label, _ in tied_rows])
        while len(pools) > 1 and np.mean(pools[-2]) >= np.mean(pools[-1]):
            pools[-2:] = [pools[-2] + pools[-1]]
    assert [row[2] for row in rows] == pytest.approx(
        [np.mean(pool) for pool in pools for _ in pool]
    )


def test_learns_high_cardinality_category_and_rare_numeric_tail(spark):
    is_rare_category = F.col("id") >= 10_049
    in_tail = F.col("id").between(10_030, 10_048)
    features = spark.range(10_100).select(
        F.col("id").alias(PIN),
        (is_rare_category | in_tail).cast("double").alias(LABEL),
        F.when(is_rare_category, 5_000)
        .otherwise(F.col("id"))
        .alias(NUMERIC_FEATURES[0]),
        *(F.lit(1).alias(name) for name in NUMERIC_FEATURES[1:]),
        *(F.lit("one").alias(name) for name in ("community_area", "property_class")),
        F.when(is_rare_category, "Straw")
        .otherwise(F.concat(F.lit("Wall "), "id"))
        .alias("char_ext_wall"),
    )
    model = RiskModel.train(features, FEW_TREES)
    importance = dict(model.importance(features).collect())
    assert len(importance) == 20 + 2 + 10_050
    assert set(sorted(importance, key=importance.get)[-2:]) == {
        NUMERIC_FEATURES[0],
        "ew_Straw",
    }
    assert (
        model.score(features).filter(F.round(PROBABILITY) != F.col(LABEL)).count() < 5
    )
    vector = (
        model.encoder.design_matrix(features.filter("char_ext_wall = 'Straw'"))
        .first()
        .features
    )
    assert [name for name, value in zip(model.encoder.feature_names, vector) if value][
        20:
    ] == ["ca_one", "pc_one", "ew_Straw"]


def test_fold_is_scored_by_model_trained_on_other_folds(spark, town, model, features):
    scored_df = modelling.out_of_fold_scores(
        spark, town, settings=FEW_TREES
    ).checkpoint()
    with_folds_df = features.join(scored_df.select(PIN, "fold"), PIN).checkpoint()
    fold_model = RiskModel.train(
        with_folds_df.filter("fold != 1"), FEW_TREES, encoder=model.encoder
    )
    expected = collect_sorted_rows(
        fold_model.score(with_folds_df.filter("fold = 1")), PIN, PROBABILITY
    )
    assert (
        collect_sorted_rows(scored_df.filter("fold = 1"), PIN, PROBABILITY) == expected
    )


def test_out_of_time_backtest_auc_is_in_expected_range(spark, large_city):
    scored_rows = collect_sorted_rows(
        modelling.out_of_time_backtest(spark, large_city),
        "training_label",
        LABEL,
        PROBABILITY,
    )
    assert any(
        training_label and not test_label
        for training_label, test_label, _ in scored_rows
    )
    assert 0.65 < brute_force.roc_auc([row[1:] for row in scored_rows]) < 0.95


def test_later_snapshot_is_scored_without_retraining(spark, town, features, scores):
    scored_rows = (
        modelling.score_later_snapshot(spark, town, settings=FEW_TREES)
        .join(features, PIN)
        .collect()
    )
    assert {row.pin14: row.probability_2023 for row in scored_rows} == scores
    assert any(row.probability_2026 != row.probability_2023 for row in scored_rows)
    rows_with_ages = [
        row for row in scored_rows if row.building_age_2026 and row.building_age
    ]
    age_delta_counts = Counter(
        row.building_age_2026 - row.building_age for row in rows_with_ages
    )
    assert age_delta_counts.most_common(1)[0][0] == 3


def test_each_scope_is_evaluated_on_its_own_parcels(spark, town, scores):
    with_condos, without_condos = (
        modelling.condo_scope_comparison(spark, town, settings=FEW_TREES)
        .orderBy("scope")
        .collect()
    )
    assert with_condos.parcel_count > without_condos.parcel_count == len(scores)
    assert without_condos.tp + without_condos.fp == sum(
        score >= 0.15 for score in scores.values()
    )
    for row in (with_condos, without_condos):
        assert (row.tp + row.fn, row.tp + row.fn + row.fp + row.tn) == (
            row.demolished_count,
            row.parcel_count,
        )
        assert row.roc_auc > 0.80


def test_logistic_baseline_is_linear_and_class_balanced(spark, town, model, features):
    _, labels, log_odds, p = map(
        np.array,
        zip(*collect_sorted_rows(modelling.logistic_baseline_scores(spark, town))),
    )
    vectors = np.array(
        [
            [1, *vector]
            for _, _, vector in collect_sorted_rows(
                model.encoder.design_matrix(features)
            )
        ]
    )
    vectors /= np.abs(vectors).max(axis=0)
    np.testing.assert_allclose(
        vectors @ np.linalg.lstsq(vectors, log_odds)[0], log_odds, atol=1e-6
    )
    assert p[labels == 1].mean() + p[labels == 0].mean() == pytest.approx(1, abs=0.01)
    assert brute_force.roc_auc(list(zip(labels.tolist(), p.tolist()))) > 0.75


def test_profiles_are_converged_kmeans_clusters_of_standardized_features(
    spark, town, model, features
):
    _, vectors, profiles, distances = map(
        np.array,
        zip(*collect_sorted_rows(modelling.demolition_profile_clusters(spark, town))),
    )
    imputed = np.array(
        [
            vector
            for _, label, vector in collect_sorted_rows(
                model.encoder.design_matrix(features)
            )
            if label
        ]
    )
    imputed = imputed[:, [NUMERIC_FEATURES.index(name) for name in PROFILE_FEATURES]]
    np.testing.assert_allclose(
        vectors, (imputed - imputed.mean(axis=0)) / imputed.std(axis=0), atol=1e-9
    )

    centroid_distances = np.array(
        [
            np.linalg.norm(vectors - vectors[profiles == p].mean(axis=0), axis=1)
            for p in (0, 1)
        ]
    )
    assert profiles[0] == 0 and (centroid_distances.argmin(axis=0) == profiles).all()
    np.testing.assert_allclose(distances, centroid_distances.min(axis=0), atol=1e-9)


def test_identical_parcels_form_one_profile(spark):
    identical_df = spark.range(3).select(
        F.col("id").alias(PIN),
        *(F.lit(1.0).alias(c) for c in (LABEL, *PROFILE_FEATURES)),
    )
    assert collect_sorted_rows(cluster_demolition_profiles(identical_df)) == [
        (i, [0.0] * 8, 0, 0.0) for i in range(3)
    ]
