"""Split selection and leaf value fitting for gradient boosting, using only aggregated gradients.

This is second-order boosting of the log loss with an L2 penalty on the leaves (Chen and Guestrin,
2016), with level-wise tree growth.

One pass over the data per level and tree would launch thousands of short Spark jobs, so trees are
grown in pipelined batches: each pass starts a new batch and adds one level to every unfinished tree
using the current gradients. Leaf values are computed last, one tree at a time, each fitted to the
residuals of all preceding trees. Within a batch, those residuals are approximated to second order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lotwatch.model.ensemble import Ensemble
from lotwatch.model.histograms import (
    GRADIENT_UNIT,
    SplitCandidates,
    StatsRequest,
    SparseSums,
    to_dense,
)
from lotwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

L2_PENALTY = 1.0
MIN_GAIN = 1e-6
# Leaf values are quantized to multiples of this, so log-odds do not depend on summation order.
_VALUE_UNIT = 2.0**-36

_NODES_IN_CACHE = 16

# A batch's result for one pass: a level of splits with each split's lower-weight child, or the leaf values.
Decision = tuple[np.ndarray, np.ndarray] | np.ndarray


@dataclass(frozen=True)
class BoostSettings:
    """Hyperparameters for training an ensemble.

    Attributes:
        n_estimators: The number of trees.
        max_depth: The number of splits from root to leaf. Each extra level doubles the model's size.
        learning_rate: The shrinkage factor applied to each tree's leaf values.
        subsample: The fraction of rows sampled for each tree.
        colsample_bytree: The fraction of features sampled for each tree.
        min_child_weight: The minimum Hessian sum required in each child of a split.
        seed: The random seed for row and feature sampling.
        bins: The number of quantile bins per numeric feature. The first and last bins are further
            halved several times.
        look_ahead: The number of trees started in each pass over the data. With 0, trees are grown
            sequentially, which takes about ``5 * max_depth`` times as many passes as the default.
    """

    n_estimators: int = 500
    max_depth: int = 6
    learning_rate: float = 0.05
    subsample: float = 0.8
    colsample_bytree: float = 0.8
    min_child_weight: int = 1
    seed: int = 42
    bins: int = 64
    look_ahead: int = 5

    def __post_init__(self) -> None:
        fractions = (self.learning_rate, self.subsample, self.colsample_bytree)
        if (
            self.n_estimators < 1
            or self.max_depth < 1
            or self.bins < 2
            or self.look_ahead < 0
        ):
            raise ValueError(
                "Grow at least one tree, of depth 1 or more, on 2 bins or more, with no negative look-ahead."
            )
        if not all(0 < fraction <= 1 for fraction in fractions):
            raise ValueError(
                "The learning rate and both shares must be above 0 and at most 1."
            )


class Booster:
    """Training state for one ensemble. Alternate ``ask`` and ``learn`` until ``ask`` returns no batches."""

    def __init__(self, candidates: SplitCandidates, settings: BoostSettings):
        self._candidates = candidates
        self._settings = settings
        self._chance = np.random.default_rng(settings.seed)
        self._unstarted = settings.n_estimators
        self._waves: dict[int, TreeBatch] = {}
        self.finished: list[tuple[np.ndarray, np.ndarray]] = []

    def ask(self) -> dict[int, TreeBatch]:
        """Start a new batch if one is due, and return the unfinished batches keyed by a stable ID."""
        if trees := min(
            self._unstarted, self._settings.look_ahead or int(not self._waves)
        ):
            batch_id = len(self.finished) + len(self._waves)
            self._waves[batch_id] = TreeBatch(
                trees, self._candidates, self._settings, self._chance
            )
            self._unstarted -= trees
        return dict(self._waves)

    def learn(self, batch_id: int, decision: Decision) -> None:
        if self._waves[batch_id].question.nodes is None:
            self.finished.append((self._waves.pop(batch_id).question.splits, decision))
        else:
            self._waves[batch_id].deepen(*decision)

    def ensemble(self) -> Ensemble:
        splits, values = map(np.concatenate, zip(*self.finished))
        candidates = self._candidates
        return Ensemble(
            candidates.feature[splits],
            candidates.threshold[splits],
            values,
            candidates.feature_column,
            candidates.feature_level,
        )


class TreeBatch:
    """Trees started in the same pass. Node ``n`` of a level has the children ``2n`` and ``2n + 1``.

    A node that does not split routes all its rows left. A batch stores no histograms, so it is small
    enough to be sent to the task that holds them.
    """

    def __init__(
        self,
        trees: int,
        candidates: SplitCandidates,
        settings: BoostSettings,
        rng: np.random.Generator,
    ):
        self._candidates = candidates
        self._max_depth = settings.max_depth
        self._learning_rate = settings.learning_rate
        self._min_child_weight = settings.min_child_weight
        num_features = len(candidates.feature_column)
        feature_ranks = rng.permuted(
            np.tile(np.arange(num_features), (trees, 1)), axis=1
        )
        self._allowed = feature_ranks < max(
            1, int(num_features * settings.colsample_bytree)
        )
        salts = rng.integers(2**64, size=trees, dtype=np.uint64) | np.uint64(1)
        self.question = StatsRequest(
            np.zeros((trees, 0), candidates.cell_type), salts, np.arange(trees)
        )

    def decide(
        self, sums: SparseSums, parents: np.ndarray | None
    ) -> tuple[Decision, np.ndarray | None]:
        """Return the decision for the global gradient sums, and the histograms for the next level's ``parents``."""
        splits, _, nodes = self.question
        if nodes is None:
            return self._leaf_values(sums), None
        histograms = to_dense(sums).reshape(-1, self._candidates.count)
        if splits.size:
            # Only the lower-weight child was aggregated; derive its sibling by histogram subtraction.
            nodes = np.append(nodes, nodes ^ 1)
            histograms = np.vstack([histograms, parents - histograms])
        splittable = (
            histograms[:, : self._candidates.ends[0]].imag.sum(axis=1)
            >= 2 * self._min_child_weight
        )
        nodes = nodes[splittable]
        histograms = histograms[splittable]
        level = np.zeros((len(splits), splits.shape[1] + 1), splits.dtype)
        allowed = self._allowed[:, self._candidates.feature][nodes // level.shape[1]]
        best = np.zeros(len(nodes), int)
        right_is_lighter = np.zeros(len(nodes), bool)
        for start in range(0, len(nodes), _NODES_IN_CACHE):
            chunk = slice(start, start + _NODES_IN_CACHE)
            best[chunk], right_is_lighter[chunk] = self._best_splits(
                histograms[chunk], allowed[chunk]
            )
        level.flat[nodes] = best
        return (level, (2 * nodes + right_is_lighter)[best > 0]), histograms[best > 0]

    def deepen(self, level: np.ndarray, lighter_children: np.ndarray) -> None:
        splits, salts, _ = self.question
        at_max_depth = 2 * level.shape[1] == 2**self._max_depth
        self.question = StatsRequest(
            np.hstack([splits, level]),
            salts,
            None if at_max_depth else lighter_children,
        )

    def _leaf_values(self, sums: SparseSums) -> np.ndarray:
        """Compute leaf values with one Newton step per tree, in order.

        The Hessian sum over the rows two leaves share determines how one's step shifts the other's gradient.
        """
        trees, num_internal = self.question.splits.shape
        values = np.zeros((trees, num_internal + 1))
        leaf, other_leaf = np.divmod(sums[0].astype(np.int64), values.size)
        totals = to_dense(
            (leaf[leaf == other_leaf], sums[1][leaf == other_leaf], values.size)
        ).reshape(values.shape)
        for tree in range(trees):
            # Aggregate by leaf pair first, so the result does not depend on how the rows were partitioned.
            cross_terms = (leaf // (num_internal + 1) == tree) & (leaf != other_leaf)
            pairs, inverse = np.unique(
                sums[0][cross_terms].astype(np.int64), return_inverse=True
            )
            shifts = np.bincount(inverse, sums[1].imag[cross_terms]) * values.take(
                pairs % values.size
            )
            gradient = totals[tree].real + np.bincount(
                pairs // values.size % (num_internal + 1), shifts, num_internal + 1
            )
            step = -self._learning_rate * gradient / (totals[tree].imag + L2_PENALTY)
            values[tree] = np.rint(step / _VALUE_UNIT) * _VALUE_UNIT
        return values

    def _best_splits(
        self, histograms: np.ndarray, allowed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best split (0 if none has enough gain) and whether its right child has less weight."""
        candidates = self._candidates

        def sum_children(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            prefix_sums = np.zeros((len(sums), candidates.count + 1))
            np.cumsum(sums, axis=1, out=prefix_sums[:, 1:])
            right = (
                prefix_sums.take(np.arange(candidates.count) + candidates.width, axis=1)
                - prefix_sums[:, :-1]
            )
            return prefix_sums[:, candidates.ends[:1]] - right, right

        (left, right), (left_weight, right_weight) = sum_children(
            histograms.real
        ), sum_children(histograms.imag)
        score = left**2 / (left_weight + L2_PENALTY) + right**2 / (
            right_weight + L2_PENALTY
        )
        meets_min_weight = np.minimum(left_weight, right_weight) >= max(
            self._min_child_weight, GRADIENT_UNIT
        )
        gain = (score - score[:, :1]) * (allowed & meets_min_weight)
        best = (np.arange(len(gain)), gain.argmax(axis=1))
        return best[1] * (gain[best] > MIN_GAIN), right_weight[best] < left_weight[best]
