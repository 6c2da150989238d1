"""Fitted tree ensemble representation and scoring."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.operators.batches import from_matrix, to_matrix
from lotwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Number of (row, tree) pairs traversed per batch; small enough to fit in the CPU cache.
_ROUTING_BATCH_SIZE = 1 << 15


@dataclass(frozen=True, eq=False)
class Ensemble:
    """Complete binary trees of equal depth, stored as arrays with one row per tree.

    Internal nodes are indexed in level order. A row goes right if its ``feature`` exceeds the node's
    ``threshold``, which is infinite for nodes that do not split. Each leaf ``value`` is in log-odds.
    An ensemble's size is independent of the row count, so it is safe to send to every task.

    Input rows are not one-hot encoded. ``column`` maps each feature to its input column; a feature
    whose ``level`` is not -1 is an indicator for that column being equal to that level.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    column: np.ndarray
    level: np.ndarray

    @property
    def depth(self) -> int:
        return self.value.shape[1].bit_length() - 1

    @property
    def used_features(self) -> np.ndarray:
        return np.unique(self.feature)

    def tests(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's split condition ``(column, low, high)``: go right if ``low < row[column] <= high``."""
        level = self.level[self.feature]
        low = np.where(level < 0, self.threshold, level - 1 + self.threshold)
        return self.column[self.feature], low, np.where(level < 0, np.inf, level)

    def leaves(self, matrix: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch's row slice and its leaf per row and tree, as indices into the flattened ``value``."""
        num_trees, num_internal_nodes = self.feature.shape
        batch_size = max(1, _ROUTING_BATCH_SIZE // num_trees)
        roots, (column, low, high) = (
            np.arange(num_trees) * num_internal_nodes,
            self.tests(),
        )
        for start in range(0, len(matrix), batch_size):
            rows = matrix[start : start + batch_size]
            row_offsets = np.arange(len(rows))[:, None] * matrix.shape[1]
            node = np.broadcast_to(roots, (len(rows), num_trees))
            for _ in range(self.depth):
                value = rows.take(row_offsets + column.take(node))
                node = (
                    2 * node
                    + (1 - roots)
                    + ((low.take(node) < value) & (value <= high.take(node)))
                )
            yield slice(start, start + batch_size), node + (
                np.arange(num_trees) - num_internal_nodes
            )

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [self.value.take(leaf).sum(axis=1) for _, leaf in self.leaves(matrix)]
        )


def predict_log_odds(ensembles: Sequence[Ensemble], features: Column) -> Column:
    """Return an array column with each ensemble's predicted log-odds for ``features``."""

    @F.arrow_udf("array<double>")
    def predict(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        return from_matrix(
            np.column_stack([ensemble.log_odds(matrix) for ensemble in ensembles])
        )

    return predict(features)


def to_probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def loss_by_tree_count(ensemble: Ensemble, matrix_df: DataFrame) -> DataFrame:
    """Compute the mean log loss per class when only the first ``tree_count`` trees are used."""
    num_trees = len(ensemble.value)

    def compute_partial_losses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        losses = np.zeros((2, num_trees))
        counts = np.zeros(2, np.int64)
        for batch in batches:
            label = batch["label"].to_numpy()
            counts += np.bincount(label, minlength=2)
            for row_slice, leaf in ensemble.leaves(to_matrix(batch["features"])):
                log_odds = ensemble.value.take(leaf).cumsum(axis=1)
                is_positive = label[row_slice] == 1
                losses[0] += np.logaddexp(0, log_odds[~is_positive]).sum(axis=0)
                losses[1] += np.logaddexp(0, -log_odds[is_positive]).sum(axis=0)
        yield pa.record_batch(
            {
                "tree_count": np.arange(1, num_trees + 1, dtype=np.int32),
                "negatives": np.full(num_trees, counts[0]),
                "positives": np.full(num_trees, counts[1]),
                "negative_loss": losses[0],
                "positive_loss": losses[1],
            }
        )

    schema = "tree_count int, negatives long, positives long, negative_loss double, positive_loss double"
    return (
        matrix_df.select("label", "features")
        .mapInArrow(compute_partial_losses, schema)
        .groupBy("tree_count")
        .agg(
            F.sum(F.col("negatives") + F.col("positives")).alias("row_count"),
            F.try_divide(F.sum("positive_loss"), F.sum("positives")).alias(
                "positive_loss"
            ),
            F.try_divide(F.sum("negative_loss"), F.sum("negatives")).alias(
                "negative_loss"
            ),
        )
        .withColumn(
            "weighted_loss", (F.col("positive_loss") + F.col("negative_loss")) / 2
        )
    )
