"""Executor-side steps of gradient boosting: routing rows to nodes and aggregating their gradients.

Each gradient and its Hessian are packed into one complex number, as its real and imaginary parts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from lotwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Gradients are quantized to multiples of this, so their sums are exact and do not depend on how the
# rows are ordered or partitioned into blocks.
GRADIENT_UNIT = 2.0**-20

_CACHE_BLOCK_ROWS = 2048

# Sparse array of sums emitted by tasks: (indices, values, dense size). Indices may repeat.
SparseSums = tuple[np.ndarray, np.ndarray, int]


class SplitCandidates:
    """All splits that a tree may choose from.

    Rows hold the numeric features followed by one level index per categorical feature (-1 for none).
    Each column is discretized into bins (``cells``): one for values up to its first threshold or
    without a level, then one per threshold or level. Split ``k`` routes bins ``k`` to
    ``k + width[k] - 1`` right. The per-row cost of a categorical feature is therefore independent of
    its cardinality, and split 0 routes nothing right.
    """

    def __init__(
        self, split_points: Sequence[Sequence[float]], level_counts: Sequence[int] = ()
    ):
        self.points = [np.asarray(points, float) for points in split_points]
        num_numeric = len(self.points)
        sizes = 1 + np.array([*map(len, self.points), *level_counts])
        self.count = int(sizes.sum())
        self.ends = sizes.cumsum()
        self.first = sizes.cumsum() - sizes
        self.column = np.repeat(np.arange(len(sizes)), sizes)
        bins = np.arange(self.count)
        is_split = bins > self.first[self.column]
        is_indicator = self.column >= num_numeric
        self.width = is_split * np.where(is_indicator, 1, self.ends[self.column] - bins)
        self.feature = is_split * np.where(
            is_indicator,
            num_numeric - 1 + np.cumsum(is_split & is_indicator),
            self.column,
        )
        self.threshold = np.concatenate(
            [
                [np.inf, *points]
                for points in (*self.points, *map(np.zeros, level_counts))
            ]
        )
        # Map each design matrix feature to its column and, for indicators, its level.
        self.feature_column = np.append(
            np.arange(num_numeric), self.column[is_split & is_indicator]
        )
        self.feature_level = np.append(
            np.full(num_numeric, -1),
            (bins - self.first[self.column] - 1)[is_split & is_indicator],
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return the global bin index of each value."""
        bins = [
            np.searchsorted(points, column)
            for points, column in zip(self.points, rows.T)
        ]
        return (
            np.column_stack([*bins, *(rows.T[len(bins) :] + 1)]) + self.first
        ).astype(self.cell_type)

    @property
    def cell_type(self) -> np.dtype:
        return np.min_scalar_type(self.count)


class StatsRequest(NamedTuple):
    """The gradient statistics required by a batch of unfinished trees of equal depth."""

    splits: np.ndarray  # per tree, the split of each internal node in level order
    salts: np.ndarray  # per tree, the hash salt for row sampling
    nodes: (
        np.ndarray | None
    )  # the nodes that need a histogram; None requests ``_compute_leaf_sums``


class TrainingTask(NamedTuple):
    """The work for one model in a single pass over the data."""

    model: int
    finished: list[
        tuple[np.ndarray, np.ndarray]
    ]  # splits and leaf values not yet applied to the stored log-odds
    questions: dict[int, StatsRequest]  # keyed by tree batch ID
    row_share: float
    positive_weight: float
    held_out_fold: int | None


def iter_training_rows(
    block: dict, tasks: Sequence[TrainingTask]
) -> Iterator[tuple[TrainingTask, dict]]:
    """Yield each task with the block's rows, excluding the task's held-out fold."""
    training_rows = {None: block}
    for task in tasks:
        if (fold := task.held_out_fold) not in training_rows:
            training_rows[fold] = {
                name: values[block["fold"] != fold] for name, values in block.items()
            }
        yield task, training_rows[fold]


def update_log_odds(
    candidates: SplitCandidates, block: dict, stored_log_odds: dict, task: TrainingTask
) -> np.ndarray:
    log_odds = stored_log_odds.get(task.model, np.zeros(len(block["label"])))
    for splits, values in task.finished:
        log_odds = log_odds + values.take(
            _route_to_nodes(candidates, block["cells"], splits)
        ).sum(axis=0)
    return log_odds


def compute_gradient_sums(
    candidates: SplitCandidates, block: dict, stored_log_odds: dict, task: TrainingTask
) -> Iterator[tuple[int, SparseSums]]:
    """Yield gradient sums per tree batch for a training block with ``cells``, ``label`` and a random ``draw``."""
    p = 0.5 + 0.5 * np.tanh(
        0.5 * update_log_odds(candidates, block, stored_log_odds, task)
    )
    scale = np.where(block["label"], task.positive_weight, 1.0) / GRADIENT_UNIT
    gradient = (
        np.rint((p - block["label"]) * scale) + 1j * np.rint(p * (1 - p) * scale)
    ) * GRADIENT_UNIT
    for batch_id, (splits, salts, nodes) in task.questions.items():
        sampled = np.outer(salts, block["draw"]) >> np.uint64(32) < int(
            task.row_share * 2**32
        )
        row_nodes = _route_to_nodes(candidates, block["cells"], splits)
        node_count = splits.size + len(splits)
        if nodes is None:
            yield batch_id, _compute_leaf_sums(row_nodes, node_count, sampled, gradient)
        else:
            offsets = np.full(node_count, -1)
            size = len(nodes) * candidates.count
            offsets[nodes] = np.arange(len(nodes)) * candidates.count
            yield batch_id, _build_histograms(
                block["cells"], offsets.take(row_nodes), sampled, gradient, size
            )


def merge_sums(left: SparseSums, right: SparseSums) -> SparseSums:
    indices = np.concatenate([left[0], right[0]])
    values = np.concatenate([left[1], right[1]])
    size = left[2]
    return (
        (indices, values, size)
        if len(indices) < size
        else _to_sparse(to_dense((indices, values, size)))
    )


def to_dense(sums: SparseSums) -> np.ndarray:
    indices, values, size = sums
    array = np.zeros(size, complex)
    np.add.at(array, indices, values)
    return array


def _to_sparse(array: np.ndarray) -> SparseSums:
    indices = np.flatnonzero(array != 0)
    return indices.astype(np.min_scalar_type(len(array))), array[indices], len(array)


def _route_to_nodes(
    candidates: SplitCandidates, bins: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    """Return the node each row reaches after each tree's last splits. A level's nodes are numbered across trees."""
    row_starts = np.arange(len(bins)) * bins.shape[1]
    node = np.arange(len(splits))[:, None]
    level_size = 1
    while level_size <= splits.shape[1]:
        split = splits[:, level_size - 1 : 2 * level_size - 1].ravel()
        row_bins = bins.take(candidates.column[split].take(node) + row_starts)
        # Bin indices are unsigned, so those below the split's first bin wrap around and exceed its width.
        row_bins -= split.astype(bins.dtype).take(node)
        node = 2 * node + (
            row_bins < candidates.width[split].astype(bins.dtype).take(node)
        )
        level_size *= 2
    return np.broadcast_to(node, (len(splits), len(bins)))


def _build_histograms(
    bins: np.ndarray,
    offsets: np.ndarray,
    sampled: np.ndarray,
    gradient: np.ndarray,
    size: int,
) -> SparseSums:
    selected = np.flatnonzero(sampled & (offsets >= 0))
    sums = np.zeros(size, complex)
    num_columns = bins.shape[1]
    for start in range(0, len(selected), _CACHE_BLOCK_ROWS):
        chunk = selected[start : start + _CACHE_BLOCK_ROWS]
        rows = chunk % len(bins)
        indices = offsets.take(chunk).repeat(num_columns)
        indices += bins.take(rows, axis=0).ravel()
        np.add.at(sums, indices, gradient.take(rows).repeat(num_columns))
    return _to_sparse(sums)


def _compute_leaf_sums(
    leaves: np.ndarray, leaf_count: int, sampled: np.ndarray, gradient: np.ndarray
) -> SparseSums:
    """Sum each tree's sampled gradients by leaf pair: one of its leaves and a leaf of the same or an earlier tree."""
    later, earlier = np.tril_indices(len(leaves))
    pairs = (leaves[later] * leaf_count + leaves[earlier])[sampled[later]]
    size = leaf_count**2
    values = np.broadcast_to(gradient, (len(later), len(gradient)))[sampled[later]]
    if size <= 16 * len(pairs):
        return _to_sparse(to_dense((pairs, values, size)))
    indices, inverse = np.unique(pairs, return_inverse=True)
    return (
        indices.astype(np.min_scalar_type(size)),
        to_dense((inverse, values, len(indices))),
        size,
    )
