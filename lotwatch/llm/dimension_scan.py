"""Inverted list scan for a batch of queries, with early pruning of candidates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from lotwatch.llm.arrays import run_start_mask

# Above this fraction of active pairs, a dense matrix product is faster than gathering individual pairs.
_DENSE_FRACTION = 0.05
_MAX_VALUES_PER_BATCH = 1 << 22
_ROUNDING_TOLERANCE = 1e-9


def column_blocks(rotated_vectors: np.ndarray, width: int) -> np.ndarray:
    """Flatten vectors into column blocks: the first ``width`` dimensions of all vectors, then the next, and so on."""
    return np.concatenate(
        [
            rotated_vectors[:, start : start + width].ravel()
            for start in range(0, rotated_vectors.shape[1], width)
        ]
    )


def distance_fraction_bounds(
    dimensions: int, width: int, significance: float
) -> list[tuple[int, float]]:
    """Return, per block end ``d``, a probabilistic upper bound on the squared distance fraction in ``d`` dimensions.

    After a random rotation, that fraction follows Beta(d / 2, (dimensions - d) / 2).
    """
    grid, bounds = np.linspace(0, 1, 20_001)[1:-1], []
    for block_end in range(width, dimensions, width):
        log_density = (block_end / 2 - 1) * np.log(grid) + (
            (dimensions - block_end) / 2 - 1
        ) * np.log1p(-grid)
        cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
        bounds.append(
            (
                block_end,
                float(
                    grid[
                        np.searchsorted(
                            cumulative_mass, (1 - significance) * cumulative_mass[-1]
                        )
                    ]
                ),
            )
        )
    return [*bounds, (dimensions, 1.0)]


class TopKCandidates:
    """Tracks the top ``k`` candidates per query. ``floors`` holds each query's minimum score for new candidates."""

    def __init__(self, query_ids: np.ndarray, min_scores: np.ndarray, k: int):
        self.query_ids = query_ids
        self.floors = min_scores.copy()
        self._k = k
        self._held = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self._added = 0

    def add(
        self, query_indices: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        eligible = (scores >= self.floors[query_indices]) & (
            vec_ids != self.query_ids[query_indices]
        )
        self._held.append(
            (query_indices[eligible], vec_ids[eligible], scores[eligible])
        )
        self._added += eligible.sum()
        if self._added > self._k * len(self.floors):
            self._trim()

    def table(self) -> pa.Table:
        self._trim()
        query_indices, vec_ids, scores = self._held[0]
        return pa.table(
            {
                "query_id": self.query_ids[query_indices],
                "vec_id": vec_ids,
                "score": scores,
            }
        )

    def _trim(self) -> None:
        query_indices, vec_ids, scores = map(np.concatenate, zip(*self._held))
        order = np.lexsort((-scores, vec_ids, query_indices))
        order = order[run_start_mask(query_indices[order], vec_ids[order])]
        order = order[np.lexsort((-scores[order], query_indices[order]))]
        ranks = np.arange(len(order)) - np.searchsorted(
            query_indices[order], query_indices[order]
        )
        top_k = order[ranks < self._k]
        kth_best = order[ranks == self._k - 1]
        self.floors[query_indices[kth_best]] = scores[kth_best]
        self._held, self._added = [
            (query_indices[top_k], vec_ids[top_k], scores[top_k])
        ], 0


def scan_inverted_list(
    top_k: TopKCandidates,
    query_indices: np.ndarray,
    queries: np.ndarray,
    rotated_queries: np.ndarray,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    blocks: np.ndarray,
    bounds: list[tuple[int, float]],
) -> None:
    """Scan an inverted list for the queries at ``query_indices`` and add the unpruned candidates to ``top_k``."""
    vectors = vectors.reshape(len(vec_ids), -1)
    batch_size = max(1, _MAX_VALUES_PER_BATCH // vectors.size)
    squared_norms = _squared_norms(vectors)
    for start in range(0, len(query_indices), batch_size):
        batch = query_indices[start : start + batch_size]
        rows, columns = filter_candidate_pairs(
            rotated_queries[batch], top_k.floors[batch], blocks, squared_norms, bounds
        )
        top_k.add(
            batch[rows],
            vec_ids[columns],
            (queries[batch[rows]] * vectors[columns]).sum(1),
        )


def filter_candidate_pairs(
    rotated_queries: np.ndarray,
    min_scores: np.ndarray,
    blocks: np.ndarray,
    squared_norms: np.ndarray,
    bounds: list[tuple[int, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and vector indices of the pairs that satisfy every partial distance bound."""
    # A pair's inner product reaches the minimum score if and only if its squared distance is within this limit.
    limits = (_squared_norms(rotated_queries)[:, None] + squared_norms) * (
        1 + _ROUNDING_TOLERANCE
    ) - 2 * min_scores[:, None]
    distances = np.zeros(limits.shape)
    active = np.ones(limits.shape, bool)
    start = 0
    for stop, fraction in bounds:
        query_block = rotated_queries[:, start:stop]
        vec_block = blocks[
            start * len(squared_norms) : stop * len(squared_norms)
        ].reshape(-1, stop - start)
        if active.mean() > _DENSE_FRACTION:
            distances += (
                _squared_norms(query_block)[:, None]
                + _squared_norms(vec_block)
                - 2 * query_block @ vec_block.T
            )
            active &= distances <= fraction * limits
        else:
            pairs = np.nonzero(active)
            distances[pairs] += _squared_norms(
                query_block[pairs[0]] - vec_block[pairs[1]]
            )
            active[pairs] = distances[pairs] <= fraction * limits[pairs]
        start = stop
    return np.nonzero(active)


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)
