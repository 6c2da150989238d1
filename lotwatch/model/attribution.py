"""Exact SHAP values: each feature's contribution to each row's log-odds.

A feature outside the coalition is marginalized by averaging both branches, weighted by their cover,
the training weight that reached them (Lundberg et al., 2020). A leaf's contribution then depends only
on the row's split decisions along the path to it. Contributions for these few decision patterns are
precomputed per tree (Yang, 2021), so explaining a row takes a few lookups, batched on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.text import string_array_literal
from lotwatch.model.ensemble import Ensemble
from lotwatch.operators.batches import from_matrix, rebatch, to_matrix
from lotwatch.operators.frames import create_names_df
from lotwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Large enough to amortize the cost of building each tree's lookup table.
ROWS_PER_BATCH = 32_768
_MAX_VALUES_PER_BATCH = 1 << 22


def leaf_weights(
    ensemble: Ensemble, train_df: DataFrame, positive_weight: float
) -> np.ndarray:
    """Return the total sample weight per tree and leaf, given rows with ``label`` and ``features``."""
    num_leaves = ensemble.value.size

    def count_leaf_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * num_leaves, np.int64)
        for batch in batches:
            label = batch["label"].to_numpy().astype(np.intp)
            for row_slice, leaf in ensemble.leaves(to_matrix(batch["features"])):
                np.add.at(
                    counts, (leaf + num_leaves * label[row_slice, None]).ravel(), 1
                )
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "rows": counts[counts > 0]}
        )

    leaf_counts = (
        train_df.select("label", "features")
        .mapInArrow(count_leaf_rows, "slot long, rows long")
        .groupBy("slot")
        .agg(F.sum("rows").alias("rows"))
        .toArrow()
    )
    counts = np.bincount(
        leaf_counts["slot"].to_numpy(), leaf_counts["rows"].to_numpy(), 2 * num_leaves
    )
    return (counts[:num_leaves] + positive_weight * counts[num_leaves:]).reshape(
        ensemble.value.shape
    )


def explain_rows(
    ensemble: Ensemble,
    weights: np.ndarray,
    matrix_df: DataFrame,
    key: str,
    used_only: bool = False,
) -> DataFrame:
    """Return each row's key, ``base_value``, ``contributions`` and ``log_odds`` (base value plus contributions).

    Contributions cover every feature, or only the ensemble's ``used_features`` if ``used_only`` is set.
    """
    used_features = ensemble.used_features
    positions, width = (
        (np.arange(len(used_features)), len(used_features))
        if used_only
        else (used_features, len(ensemble.column))
    )

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(
            batches, min(ROWS_PER_BATCH, _MAX_VALUES_PER_BATCH // width + 1)
        ):
            rows = to_matrix(batch["features"])
            contributions = np.zeros((len(rows), width))
            contributions[:, positions] = _compute_contributions(
                ensemble, weights, rows
            )
            yield pa.record_batch(
                {
                    key: batch[key],
                    "contributions": from_matrix(contributions),
                    "log_odds": ensemble.log_odds(rows),
                }
            )

    base_value = float(np.average(ensemble.value, weights=weights, axis=1).sum())
    key_type = matrix_df.schema[key].dataType.simpleString()
    return (
        matrix_df.select(key, "features")
        .mapInArrow(
            explain_batches,
            f"{key} {key_type}, contributions array<double>, log_odds double",
        )
        .select(key, F.lit(base_value).alias("base_value"), "contributions", "log_odds")
    )


def feature_importance(
    shap_df: DataFrame, names: Sequence[str], explained_names: Sequence[str]
) -> DataFrame:
    """Return the mean absolute contribution (``mean_abs_shap``) per ``feature`` in ``names``; 0 if not explained."""
    importance_df = (
        shap_df.select(F.posexplode("contributions").alias("position", "contribution"))
        .groupBy("position")
        .agg(F.avg(F.abs("contribution")).alias("mean_abs_shap"))
        .select(
            string_array_literal(explained_names)[F.col("position")].alias("feature"),
            "mean_abs_shap",
        )
    )
    unused_df = create_names_df(
        shap_df, "feature", sorted(set(names) - set(explained_names))
    )
    return importance_df.union(unused_df.withColumn("mean_abs_shap", F.lit(0.0)))


def top_contributing_features(
    shap_df: DataFrame, key: str, names: Sequence[str], k: int = 3
) -> DataFrame:
    """Return up to ``k`` largest positive contributions per row as ``reason_rank``, ``feature``, ``contribution``."""
    named_df = shap_df.select(
        key,
        F.col("contributions").alias("contribution"),
        string_array_literal(names).alias("feature"),
    )
    top_k = F.slice(
        F.sort_array(F.arrays_zip("contribution", "feature"), asc=False), 1, k
    )
    return (
        named_df.select(key, F.posexplode(top_k).alias("position", "reason"))
        .select(
            key,
            (F.col("position") + 1).alias("reason_rank"),
            "reason.feature",
            "reason.contribution",
        )
        .filter(F.col("contribution") > 0)
    )


def _compute_contributions(
    ensemble: Ensemble, weights: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Compute each row's SHAP values for the ensemble's ``used_features``."""
    columns = np.ascontiguousarray(rows.T)
    depth = ensemble.depth
    used_features = ensemble.used_features
    result = np.zeros((len(used_features), len(rows)))
    levels = np.arange(depth)
    # A deep tree can have more decision patterns than there are rows; if so, evaluate only the observed ones.
    use_lookup_table = 2**depth <= len(rows)
    chunk_size = max(
        1, _MAX_VALUES_PER_BATCH // max(4 * depth * min(2**depth, len(rows)), len(rows))
    )
    trees = zip(
        np.searchsorted(used_features, ensemble.feature),
        *ensemble.tests(),
        ensemble.value,
        weights,
    )
    for feature, column, low, high, value, weight in trees:
        nonzero_pairs = np.flatnonzero(value.reshape(-1, 2).any(axis=1))
        for start in range(0, len(nonzero_pairs), chunk_size):
            # Build a bitmask per sibling leaf pair and row: one bit per ancestor, set if the row goes right.
            leaf_pairs = nonzero_pairs[start : start + chunk_size]
            ancestors = np.zeros(1, int)
            patterns = np.zeros((1, len(rows)), np.min_scalar_type(2**depth))
            for level in levels:
                parents = ancestors
                ancestors = np.unique(leaf_pairs >> (depth - 1 - level))
                nodes = 2**level - 1 + ancestors
                feature_values = columns[column[nodes]]
                goes_right = (low[nodes, None] < feature_values) & (
                    feature_values <= high[nodes, None]
                )
                patterns = (
                    2 * patterns[np.searchsorted(parents, ancestors >> 1)] + goes_right
                )

            table_patterns = (
                np.arange(2**depth)
                if use_lookup_table
                else patterns.repeat(2, axis=0)[:, None]
            )
            for pattern, path_features, tables in zip(
                patterns,
                *_build_contribution_table(
                    feature, value, weight, leaf_pairs, table_patterns
                ),
            ):
                index = (
                    pattern.astype(np.intp)
                    if use_lookup_table
                    else np.arange(len(rows))
                )
                for level in np.flatnonzero(tables.any(axis=1)):
                    result[path_features[level]] += tables[level].take(index)
    return result.T


def _build_contribution_table(
    feature: np.ndarray,
    value: np.ndarray,
    weight: np.ndarray,
    leaf_pairs: np.ndarray,
    patterns: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the path features of each sibling leaf pair and their contributions per decision pattern."""
    depth = len(value).bit_length() - 1
    leaf = (2 * leaf_pairs[:, None] + [0, 1]).reshape(-1, 1)
    levels = np.arange(depth + 1)
    path = 2**levels - 1 + (leaf >> (depth - levels))
    cover = np.concatenate(
        [weight.reshape(2**level, -1).sum(axis=1) for level in levels]
    )[path]
    cover_ratio = cover[:, 1:] / np.maximum(cover[:, :-1], np.finfo(float).tiny)
    path_features = feature[path[:, :-1]]

    # A feature repeated on a path counts once and is assigned to the level of its first occurrence.
    same_feature = path_features[:, :, None] == path_features[:, None, :]
    same_feature &= (same_feature.argmax(axis=2) == levels[:-1])[:, :, None]
    absent_fraction = np.where(same_feature, cover_ratio[:, None, :], 1.0).prod(axis=2)[
        :, :, None
    ]
    feature_bitmask = (same_feature << (depth - 1 - levels[:-1])).sum(axis=2)[
        :, :, None
    ]
    present_fraction = ((patterns ^ leaf[:, :, None]) & feature_bitmask) == 0
    delta = present_fraction - absent_fraction

    # A Shapley value is the integral over t of a feature's marginal contribution when each other feature is
    # present with probability t. The integrand is a polynomial, so Gauss-Legendre quadrature is exact.
    integral = np.zeros_like(delta)
    for quad_node, quad_weight in zip(
        *np.polynomial.legendre.leggauss((depth + 1) // 2)
    ):
        factors = np.maximum(
            absent_fraction + (quad_node + 1) / 2 * delta, np.finfo(float).tiny
        )
        integral += quad_weight / 2 * factors.prod(axis=1, keepdims=True) / factors
    contributions = value[leaf][:, :, None] * delta * integral
    return path_features[::2], contributions[::2] + contributions[1::2]
