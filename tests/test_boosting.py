"""Tests for gradient-boosted trees and feature attributions against reference implementations."""

from __future__ import annotations

import math
from dataclasses import replace
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import DataFrame

from lotwatch.model import attribution, boosting
from lotwatch.model.boosting import FitSpec, fit_ensembles
from lotwatch.model.ensemble import Ensemble, loss_by_tree_count
from lotwatch.model.growth import L2_PENALTY, BoostSettings
from lotwatch.model.histograms import SplitCandidates
from tests.helpers import tree_bytes

POSITIVE_WEIGHT = 3.0
SPLIT_POINTS = [[0.0, 1.0, 2.0, 3.0, 4.0]] * 3 + [[0.0], [], [0.0]]
FINE_SPLITS = SplitCandidates([np.linspace(0, 1, 64)] * 8)
NO_SUBSAMPLING = BoostSettings(
    4, 3, 0.3, subsample=1.0, colsample_bytree=1.0, min_child_weight=2, look_ahead=0
)

_chance = np.random.default_rng(8)
X = np.column_stack(
    [
        _chance.integers(0, 6, (400, 3)),
        _chance.integers(0, 2, 400),
        np.full(400, 7),
        np.zeros(400),
    ]
)
Y = (X[:, 0] * X[:, 3] + abs(X[:, 1] - 2) + _chance.normal(0, 1.5, 400) > 4).astype(int)
W = np.where(Y == 1, POSITIVE_WEIGHT, 1.0)


@pytest.fixture(scope="module")
def matrix(spark) -> DataFrame:
    rows = [(i, int(Y[i]), i % 3, X[i].tolist()) for i in range(len(X))]
    return spark.createDataFrame(
        rows, "id int, label int, fold int, features array<double>"
    ).checkpoint()


def fit_test_ensembles(matrix: DataFrame, *specs: FitSpec) -> list[Ensemble]:
    return fit_ensembles(matrix, "id", SplitCandidates(SPLIT_POINTS), specs)


def assert_same_trees(a: Ensemble, b: Ensemble) -> None:
    for attr in ("feature", "threshold", "value"):
        np.testing.assert_array_equal(getattr(a, attr), getattr(b, attr))


def reference_newton_step(
    row_mask: np.ndarray, g: np.ndarray, h: np.ndarray, depth: int
) -> np.ndarray:
    """Compute the Newton step for each row in ``row_mask`` by exact greedy split search on the raw data."""

    def score(mask: np.ndarray) -> float:
        return g[mask].sum() ** 2 / (h[mask].sum() + L2_PENALTY)

    splits = [
        (row_mask & (X[:, f] <= t), row_mask & (X[:, f] > t))
        for f, thresholds in enumerate(SPLIT_POINTS)
        for t in thresholds
    ]
    valid_splits = [
        split
        for split in splits
        if depth
        and min(h[child_mask].sum() for child_mask in split)
        >= NO_SUBSAMPLING.min_child_weight
    ]
    best_split = max(
        valid_splits, key=lambda split: sum(map(score, split)), default=None
    )
    if best_split is None or sum(map(score, best_split)) <= score(row_mask):
        return row_mask * -g[row_mask].sum() / (h[row_mask].sum() + L2_PENALTY)
    return sum(
        reference_newton_step(child_mask, g, h, depth - 1) for child_mask in best_split
    )


def expected_output(ensemble: Ensemble, row: np.ndarray, coalition: set[int]) -> float:
    """Return the expected log-odds, averaging both branches by training weight for features not in ``coalition``."""
    num_internal_nodes = ensemble.feature.shape[1]

    def traverse(tree: int, node: int, node_mask: np.ndarray) -> float:
        if node >= num_internal_nodes:
            return ensemble.value[tree, node - num_internal_nodes]
        feature = ensemble.feature[tree, node]
        threshold = ensemble.threshold[tree, node]
        child_masks = [
            node_mask & (X[:, feature] <= threshold),
            node_mask & (X[:, feature] > threshold),
        ]
        branch_weights = [
            W[child_mask].sum() / W[node_mask].sum() for child_mask in child_masks
        ]
        if feature in coalition:
            branch_weights = [row[feature] <= threshold, row[feature] > threshold]
        return sum(
            weight * traverse(tree, 2 * node + 1 + i, child_masks[i])
            for i, weight in enumerate(branch_weights)
            if weight
        )

    return sum(
        traverse(tree, 0, np.full(len(X), True)) for tree in range(len(ensemble.value))
    )


def test_trees_match_exact_greedy_boosting(matrix):
    log_odds = np.zeros(len(X))
    for _ in range(NO_SUBSAMPLING.n_estimators):
        p = 1 / (1 + np.exp(-log_odds))
        step = reference_newton_step(
            np.full(len(X), True),
            W * (p - Y),
            W * p * (1 - p),
            NO_SUBSAMPLING.max_depth,
        )
        log_odds += NO_SUBSAMPLING.learning_rate * step
    (ensemble,) = fit_test_ensembles(matrix, FitSpec(NO_SUBSAMPLING, POSITIVE_WEIGHT))
    np.testing.assert_allclose(ensemble.log_odds(X), log_odds, atol=1e-5)


def test_look_ahead_trees_fit_residuals_of_earlier_trees(matrix):
    (ensemble,) = fit_test_ensembles(
        matrix,
        FitSpec(
            replace(NO_SUBSAMPLING, n_estimators=23, learning_rate=0.05, look_ahead=5),
            POSITIVE_WEIGHT,
        ),
    )
    leaves = np.vstack([leaf for _, leaf in ensemble.leaves(X)])
    log_odds = np.zeros(len(X))
    assert leaves.shape[1] == 23
    for tree, leaf in enumerate(leaves.T):
        # Within a batch of trees, the gradient is linearized in the log-odds using the Hessian at the batch start.
        if tree % 5 == 0:
            batch_start_log_odds = log_odds
            p = 1 / (1 + np.exp(-log_odds))
        gradient = W * (p - Y + p * (1 - p) * (log_odds - batch_start_log_odds))
        hessian = W * p * (1 - p)
        newton_step = -np.bincount(leaf, gradient) / (
            np.bincount(leaf, hessian) + L2_PENALTY
        )
        np.testing.assert_allclose(
            ensemble.value.take(leaf), 0.05 * newton_step[leaf], atol=1e-6
        )
        log_odds = log_odds + ensemble.value.take(leaf)


def test_single_fit_uses_balanced_partitions_and_one_pass_per_five_trees(
    spark, matrix, monkeypatch
):
    original_one_pass = boosting._one_pass
    partition_sizes_by_pass = []

    def record_sizes_then_run_pass(rdd, *args):
        partition_sizes_by_pass.append(
            rdd.map(lambda item: len(item[1].get("label", ())))
            .glom()
            .map(sum)
            .collect()
        )
        return original_one_pass(rdd, *args)

    monkeypatch.setattr(boosting, "_one_pass", record_sizes_then_run_pass)
    fit_test_ensembles(
        matrix.coalesce(1), FitSpec(BoostSettings(n_estimators=20), POSITIVE_WEIGHT)
    )
    assert len(partition_sizes_by_pass) == 20 // 5 + 6
    for partition_sizes in partition_sizes_by_pass:
        assert len(partition_sizes) == min(
            boosting.MIN_TASKS, spark.sparkContext.defaultParallelism
        )
        assert (
            sum(partition_sizes) == len(X)
            and max(partition_sizes) <= 2 * min(partition_sizes) + 2
        )


def test_trees_are_independent_of_partitioning_and_concurrent_fits(matrix):
    specs = [
        FitSpec(BoostSettings(25, 4), POSITIVE_WEIGHT),
        FitSpec(BoostSettings(3, 2, seed=1), 1.5, held_out_fold=1),
    ]
    for spec, jointly_fitted in zip(
        specs, fit_test_ensembles(matrix.repartition(23), *specs), strict=True
    ):
        assert_same_trees(jointly_fitted, *fit_test_ensembles(matrix, spec))


def test_training_recovers_from_full_cache_eviction(spark, matrix, monkeypatch):
    original_one_pass = boosting._one_pass
    spec = FitSpec(BoostSettings(30, 2), POSITIVE_WEIGHT)
    (baseline,) = fit_test_ensembles(matrix, spec)

    def unpersist_then_run_pass(*args):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return original_one_pass(*args)

    monkeypatch.setattr(boosting, "PASSES_PER_SNAPSHOT", 2)
    monkeypatch.setattr(boosting, "SNAPSHOTS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosting, "_one_pass", unpersist_then_run_pass)
    assert_same_trees(baseline, *fit_test_ensembles(matrix, spec))


def test_category_index_is_equivalent_to_one_hot_encoding(spark, matrix):
    spec = FitSpec(BoostSettings(10, 3), POSITIVE_WEIGHT)
    one_hot_features = np.column_stack([X[:, :1], np.eye(6)[X[:, 1].astype(int), 1:]])
    rows = [(i, int(Y[i]), one_hot_features[i].tolist()) for i in range(len(X))]
    one_hot_df = spark.createDataFrame(
        rows, "id int, label int, features array<double>"
    )
    (expected,) = fit_ensembles(
        one_hot_df, "id", SplitCandidates([SPLIT_POINTS[0], *[[0.0]] * 5]), [spec]
    )
    indexed_df = matrix.selectExpr(
        "id", "label", "array(features[0], features[1] - 1) AS features"
    )
    (ensemble,) = fit_ensembles(
        indexed_df, "id", SplitCandidates(SPLIT_POINTS[:1], [5]), [spec]
    )
    assert_same_trees(ensemble, expected)
    weights = attribution.leaf_weights(expected, one_hot_df, POSITIVE_WEIGHT)
    attributions = [
        attribution.explain_rows(model, weights, df, "id").collect()
        for model, df in [(ensemble, indexed_df), (expected, one_hot_df)]
    ]
    assert sorted(attributions[0]) == sorted(attributions[1])


def test_held_out_fold_does_not_affect_training(matrix):
    spec = FitSpec(BoostSettings(10, 3), POSITIVE_WEIGHT)
    assert_same_trees(
        *fit_test_ensembles(matrix, replace(spec, held_out_fold=2)),
        *fit_test_ensembles(matrix.filter("fold != 2"), spec),
    )


def test_each_hyperparameter_affects_trees(matrix):
    overrides = [{}, {"subsample": 0.5}, {"subsample": 0.5, "seed": 1}]
    overrides += [{"colsample_bytree": 0.2}, {"min_child_weight": 999}]
    ensembles = fit_test_ensembles(
        matrix,
        *(
            FitSpec(replace(NO_SUBSAMPLING, **override), POSITIVE_WEIGHT)
            for override in overrides
        ),
    )
    assert len({ensemble.value.tobytes() for ensemble in ensembles}) == len(overrides)
    *_, column_sampled, unsplit = ensembles
    assert all(
        len(set(features[np.isfinite(thresholds)])) <= 1
        for features, thresholds in zip(
            column_sampled.feature, column_sampled.threshold
        )
    )
    assert np.isinf(unsplit.threshold).all()


@pytest.mark.parametrize(
    "change",
    [{"n_estimators": 0}, {"max_depth": 0}, {"subsample": 0}, {"learning_rate": 2}],
)
def test_rejects_invalid_hyperparameters(change):
    with pytest.raises(ValueError):
        BoostSettings(**change)


@pytest.mark.parametrize("depth", [1, 4, 7, 12])
def test_contributions_are_shapley_values(matrix, depth):
    (ensemble,) = fit_test_ensembles(
        matrix, FitSpec(BoostSettings(3, depth, learning_rate=0.5), POSITIVE_WEIGHT)
    )
    weights = attribution.leaf_weights(ensemble, matrix, POSITIVE_WEIGHT)
    attributions = (
        attribution.explain_rows(ensemble, weights, matrix, "id")
        .orderBy("id")
        .collect()
    )

    for row in attributions:
        assert row.base_value + sum(row.contributions) == pytest.approx(row.log_odds)
        assert row.contributions[4:] == [0, 0]
    feature_indices = range(4)
    for row in attributions[:8]:
        coalitions = (
            coalition
            for size in range(5)
            for coalition in combinations(feature_indices, size)
        )
        coalition_values = {
            coalition: expected_output(ensemble, X[row.id], set(coalition))
            for coalition in coalitions
        }
        for feature in feature_indices:
            weighted_marginals = [
                (coalition_values[tuple(sorted((*coalition, feature)))] - value)
                / 4
                / math.comb(3, len(coalition))
                for coalition, value in coalition_values.items()
                if feature not in coalition
            ]
            assert row.contributions[feature] == pytest.approx(
                sum(weighted_marginals), abs=1e-12
            )


def test_loss_by_tree_count_matches_truncated_ensembles(matrix):
    (ensemble,) = fit_test_ensembles(matrix, FitSpec(NO_SUBSAMPLING, POSITIVE_WEIGHT))
    losses = loss_by_tree_count(ensemble, matrix).orderBy("tree_count").collect()
    assert [row.tree_count for row in losses] == [1, 2, 3, 4]
    for tree_count, row_count, positive_loss, negative_loss, weighted_loss in losses:
        truncated = replace(
            ensemble,
            **{
                attr: getattr(ensemble, attr)[:tree_count]
                for attr in ("feature", "threshold", "value")
            },
        )
        p = 1 / (1 + np.exp(-truncated.log_odds(X)))
        assert row_count == len(X)
        assert (positive_loss, negative_loss) == pytest.approx(
            (-np.log(p[Y == 1]).mean(), -np.log1p(-p[Y == 0]).mean())
        )
        assert weighted_loss == pytest.approx((positive_loss + negative_loss) / 2)


@pytest.fixture(scope="module")
def fine_matrix(spark) -> DataFrame:
    """Generate rows that fill the ``FINE_SPLITS`` bins, so the histograms are much larger than the trees."""
    values = np.random.default_rng(3).random((3000, 8))
    rows = [
        (i, int(row[0] + row[1] * row[2] > 0.9), i % 3, row.tolist())
        for i, row in enumerate(values)
    ]
    return spark.createDataFrame(
        rows, "id int, label int, fold int, features array<double>"
    ).checkpoint()


def test_cross_validation_collects_fewer_bytes_than_total_tree_size(
    fine_matrix, collected_bytes
):
    specs = [
        FitSpec(BoostSettings(10, depth), POSITIVE_WEIGHT, fold)
        for depth in (4, 7)
        for fold in range(3)
    ]
    ensembles = fit_ensembles(fine_matrix, "id", FINE_SPLITS, specs)
    assert 0 < sum(collected_bytes) < tree_bytes(ensembles)


def test_histograms_are_restored_from_checkpoint(matrix, monkeypatch):
    original_one_pass = boosting._one_pass
    spec = FitSpec(BoostSettings(10, 4), POSITIVE_WEIGHT)
    checkpoints = set()
    (baseline,) = fit_test_ensembles(matrix, spec)

    def run_pass_then_unpersist(*args):
        decisions = original_one_pass(*args)
        decider = args[-1]
        checkpoints.add(decider._latest.getCheckpointFile())
        decider._latest.unpersist(True)
        return decisions

    monkeypatch.setattr(boosting, "PASSES_PER_SNAPSHOT", 2)
    monkeypatch.setattr(boosting, "_one_pass", run_pass_then_unpersist)
    assert_same_trees(baseline, *fit_test_ensembles(matrix, spec))
    assert [Path(urlparse(uri).path).exists() for uri in checkpoints - {None}] == [
        False
    ] * 3


def test_handles_partition_with_only_held_out_rows(matrix):
    subset_df = matrix.filter("id < 2 OR fold = 2")
    spec = FitSpec(BoostSettings(2, 2), POSITIVE_WEIGHT)
    assert_same_trees(
        *fit_test_ensembles(subset_df, replace(spec, held_out_fold=2)),
        *fit_test_ensembles(subset_df.filter("fold != 2"), spec),
    )


def test_collected_bytes_do_not_grow_with_task_count(
    fine_matrix, collected_bytes, monkeypatch
):
    specs = [FitSpec(BoostSettings(10, 4), POSITIVE_WEIGHT)]
    (baseline,) = fit_ensembles(fine_matrix, "id", FINE_SPLITS, specs)
    baseline_bytes = sum(collected_bytes)
    collected_bytes.clear()

    monkeypatch.setattr(boosting, "ROWS_PER_BLOCK", 300)
    monkeypatch.setattr(boosting, "MAX_BLOCKS_PER_TASK", 1)
    monkeypatch.setattr(boosting, "SUMS_PER_MERGE", 3)
    assert_same_trees(baseline, *fit_ensembles(fine_matrix, "id", FINE_SPLITS, specs))
    assert sum(collected_bytes) < 1.05 * baseline_bytes < 3 * tree_bytes([baseline])
