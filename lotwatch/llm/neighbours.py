"""Approximate nearest neighbour search by inner product, with adaptive dimension sampling.

Vectors are clustered into inverted lists, randomly rotated and stored in column blocks. After the
rotation, the fraction of a squared distance in the leading dimensions has a known distribution, so
a hypothesis test after each block prunes the candidates that are almost surely too far (Gao and
Long, "High-Dimensional Approximate Nearest Neighbor Search", 2023). The rest are scored exactly.

Inverted lists are packed into cells of bounded size, and queries are routed to the cells in blocks
of bounded size. Only the centroids and a small calibration set are ever broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_start_mask,
    concat_ranges,
    to_list_array,
)
from lotwatch.llm.dimension_scan import (
    TopKCandidates,
    column_blocks,
    distance_fraction_bounds,
    scan_inverted_list,
)
from lotwatch.llm.tables import materialize, task_count
from lotwatch.operators.batches import rebatch, to_matrix

_MAX_ROWS_PER_BATCH = 1024
_K_MEANS_ITERATIONS = 8
_SAMPLE_ROWS_PER_LIST = 16


@dataclass(frozen=True)
class SearchSettings:
    """Settings for building and searching a vector index.

    The centroids are fitted on a sample of at most ``sample_values`` floats; every row is indexed.
    The number of lists to probe is tuned to reach ``target_recall`` against an exact search of
    ``calibration_queries`` queries. Each test prunes a true neighbour with probability below ``significance``.
    A task holds one cell and one block of queries, each of about ``block_values`` floats.
    """

    sample_values: int = 1 << 21
    calibration_queries: int = 200
    target_recall: float = 0.97
    significance: float = 0.002
    block_dimensions: int = 16
    block_values: int = 1 << 18
    seed: int = 0


@dataclass(frozen=True)
class VectorIndex:
    lists: DataFrame  # one row per inverted list and cell, with its ids, original vectors and column blocks
    centroids: np.ndarray
    rotation: np.ndarray
    list_offsets: (
        np.ndarray
    )  # row offsets of the inverted lists, as if they were concatenated
    settings: SearchSettings

    @classmethod
    def build(
        cls, embeddings: DataFrame, settings: SearchSettings | None = None
    ) -> VectorIndex:
        """Build an index from the ``vec_id`` and ``embedding`` columns.

        Rows are dropped if their id or vector is null, or if the vector is zero, contains a null or
        non-finite value, or does not have the most common length. Rows with the same id count as one
        neighbour, with their highest score.
        """
        settings = settings or SearchSettings()
        vectors = _filter_valid_embeddings(embeddings)
        length_counts = (
            vectors.groupBy(F.size("vector").alias("length"))
            .count()
            .orderBy(F.desc("count"), "length")
        )
        dimensions, row_count = length_counts.first() or (1, 0)
        vectors = vectors.filter(F.size("vector") == dimensions)

        sample = _sample_vectors(
            vectors, row_count, max(1, settings.sample_values // dimensions), dimensions
        )
        rng = np.random.default_rng(settings.seed)
        centroids = _spherical_k_means(
            sample, min(round(row_count**0.5), len(sample) // _SAMPLE_ROWS_PER_LIST)
        )
        rotation = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0]

        def assign_nearest_list(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch(batches, _MAX_ROWS_PER_BATCH):
                yield batch.append_column(
                    "list",
                    pa.array((to_matrix(batch["vector"]) @ centroids.T).argmax(1)),
                )

        assigned = materialize(
            vectors.mapInArrow(
                assign_nearest_list, "id long, vector array<double>, list long"
            )
        )
        list_sizes = dict(assigned.groupBy("list").count().collect())
        offsets = lengths_to_offsets(
            [list_sizes.get(list_id, 0) for list_id in range(len(centroids))]
        )

        # Hash each row to a position within its list's offset range, so a skewed list spans many cells.
        bounds = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
        list_col = F.col("list").cast("int")
        position = bounds[list_col] + F.pmod(
            F.xxhash64("id", "vector"), bounds[list_col + 1] - bounds[list_col]
        )
        cell = F.floor(position / _rows_per_block(settings, dimensions))

        def pack_cell(rows: pa.Table) -> pa.Table:
            rows = (
                rows.sort_by([("list", "ascending"), ("id", "ascending")])
                .combine_chunks()
                .to_batches()[0]
            )
            matrix = to_matrix(rows["vector"])
            starts = np.flatnonzero(run_start_mask(rows["list"].to_numpy()))
            row_offsets = np.append(starts, len(matrix))
            blocks = [
                column_blocks(part, settings.block_dimensions)
                for part in np.split(matrix @ rotation, starts[1:])
            ]
            columns = {
                "cell": rows["cell"].take(starts),
                "list": rows["list"].take(starts),
                "ids": to_list_array(rows["id"], row_offsets),
                "vectors": to_list_array(matrix.ravel(), row_offsets * dimensions),
                "blocks": to_list_array(
                    np.concatenate(blocks), row_offsets * dimensions
                ),
            }
            return pa.table(columns)

        schema = "cell long, list long, ids array<long>, vectors array<double>, blocks array<double>"
        inverted_lists = materialize(
            assigned.withColumn("cell", cell)
            .groupBy("cell")
            .applyInArrow(pack_cell, schema)
        )
        return cls(inverted_lists, centroids, rotation, offsets, settings)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` neighbours found per query: ``query_id``, ``rank`` (1-based), ``vec_id``, ``score``.

        ``queries`` has the same columns and validity rules as the indexed table. A query never matches
        its own id. Scores are exact inner products in double precision; ties go to the smaller id.
        """
        if k < 1:
            raise ValueError("k must be at least 1.")
        valid_queries = materialize(
            _filter_valid_embeddings(queries).filter(
                F.size("vector") == len(self.rotation)
            )
        )
        initial_probes, total_probes = self._calibrate(valid_queries, k)

        # Scan the nearest lists first to get a score threshold per query, so the second pass can prune early.
        first_pass = materialize(
            _top_k_per_query(
                self._scan(
                    valid_queries.withColumn("floor", F.lit(-np.inf)),
                    k,
                    initial_probes,
                    None,
                ),
                k,
            )
        )
        thresholds = first_pass.filter(F.col("rank") == k).select(
            F.col("query_id").alias("id"), F.col("score").alias("floor")
        )
        second_pass = self._scan(
            valid_queries.join(thresholds, "id", "left").fillna({"floor": -np.inf}),
            k,
            initial_probes,
            total_probes,
        )
        return _top_k_per_query(first_pass.drop("rank").unionByName(second_pass), k)

    def _calibrate(self, queries: DataFrame, k: int) -> tuple[int, int]:
        """Estimate the number of lists to probe for 50% recall and for the target recall."""
        centroids = self.centroids
        dimensions = len(self.rotation)
        sample = _sample_vectors(
            queries, queries.count(), self.settings.calibration_queries, dimensions
        )

        def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            scores = np.empty((len(sample), 0))
            list_ids = np.empty((len(sample), 0), np.int64)
            for batch in batches:
                for list_id, vectors in zip(batch["list"].to_numpy(), batch["vectors"]):
                    new_scores = (
                        sample @ vectors.values.to_numpy().reshape(-1, dimensions).T
                    )
                    scores = np.hstack([scores, new_scores])
                    list_ids = np.hstack([list_ids, np.full(new_scores.shape, list_id)])
                    top_indices = np.argsort(-scores, axis=1)[:, : k + 1]
                    scores = np.take_along_axis(scores, top_indices, 1)
                    list_ids = np.take_along_axis(list_ids, top_indices, 1)
            query_indices = np.repeat(np.arange(len(sample)), scores.shape[1])
            yield pa.record_batch(
                {
                    "trial": query_indices,
                    "score": scores.ravel(),
                    "list": list_ids.ravel(),
                }
            )

        candidates = self.lists.select("list", "vectors").mapInArrow(
            search_exact, "trial long, score double, list long"
        )
        rank = F.row_number().over(
            Window.partitionBy("trial").orderBy(F.desc("score"), "list")
        )
        ground_truth = (
            candidates.withColumn("rank", rank).filter(F.col("rank") <= k + 1).toArrow()
        )
        if not ground_truth.num_rows:
            return 1, 1
        required_probes = (
            1
            + np.argsort(np.argsort(-sample @ centroids.T))[
                ground_truth["trial"].to_numpy(), ground_truth["list"].to_numpy()
            ]
        )
        return tuple(
            np.quantile(
                required_probes, [0.5, self.settings.target_recall], method="higher"
            ).tolist()
        )

    def _scan(
        self, queries: DataFrame, k: int, initial_probes: int, total_probes: int | None
    ) -> DataFrame:
        """Scan each query's ``initial_probes`` nearest lists or, given ``total_probes``, the rest up to that count."""
        centroids = self.centroids
        rotation = self.rotation
        offsets = self.list_offsets
        settings = self.settings
        dimensions = len(rotation)
        sizes = np.diff(offsets)
        block_rows = _rows_per_block(settings, dimensions)
        fraction_bounds = distance_fraction_bounds(
            dimensions, settings.block_dimensions, settings.significance
        )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch(batches, _MAX_ROWS_PER_BATCH // 8):
                order = np.argsort(
                    -to_matrix(batch["vector"]) @ centroids.T, kind="stable"
                )
                # If the nearest lists are small, extend the first pass to cover k rows besides the query itself.
                is_first_pass = (np.arange(len(sizes)) < initial_probes) | (
                    np.cumsum(sizes[order], 1) - sizes[order] <= k
                )
                probe_mask = (
                    is_first_pass
                    if total_probes is None
                    else ~is_first_pass & (np.arange(len(sizes)) < total_probes)
                )
                probe_mask &= sizes[order] > 0
                query_indices = np.nonzero(probe_mask)[0]
                list_ids = order[probe_mask]
                first_cell = offsets[list_ids] // block_rows
                n_cells = (offsets[list_ids + 1] - 1) // block_rows - first_cell + 1
                query_indices = np.repeat(query_indices, n_cells)
                list_ids = np.repeat(list_ids, n_cells)
                cell_ids = concat_ranges(first_cell, n_cells)
                by_cell = np.lexsort((cell_ids, query_indices))
                query_indices = query_indices[by_cell]
                list_ids = list_ids[by_cell]
                cell_ids = cell_ids[by_cell]
                group_starts = np.flatnonzero(run_start_mask(query_indices, cell_ids))
                probe_lists = to_list_array(
                    list_ids.astype(np.int32), np.append(group_starts, len(list_ids))
                )
                for start in range(0, len(group_starts), _MAX_ROWS_PER_BATCH):
                    chunk = group_starts[start : start + _MAX_ROWS_PER_BATCH]
                    routed_batch = batch.take(query_indices[chunk]).append_column(
                        "cell", pa.array(cell_ids[chunk])
                    )
                    yield routed_batch.append_column(
                        "lists", probe_lists.slice(start, len(chunk))
                    )

        def scan_cell(cell_queries: pa.Table, cell_lists: pa.Table) -> pa.Table:
            top_k = TopKCandidates(
                cell_queries["id"].to_numpy(), cell_queries["floor"].to_numpy(), k
            )
            if cell_queries.num_rows:
                vectors = to_matrix(cell_queries["vector"].combine_chunks())
                rotated, (probe_lists, probe_offsets) = vectors @ rotation, from_lists(
                    cell_queries["lists"].combine_chunks()
                )
                query_indices = offsets_to_row_indices(probe_offsets)
                for list_id, *arrays in zip(
                    cell_lists["list"].to_numpy(),
                    cell_lists["ids"],
                    cell_lists["vectors"],
                    cell_lists["blocks"],
                ):
                    stored_list = [array.values.to_numpy() for array in arrays]
                    scan_inverted_list(
                        top_k,
                        query_indices[probe_lists == list_id],
                        vectors,
                        rotated,
                        *stored_list,
                        fraction_bounds,
                    )
            return top_k.table()

        schema = (
            "id long, vector array<double>, floor double, cell long, lists array<int>"
        )
        routed_queries = queries.select("id", "vector", "floor").mapInArrow(
            route_queries, schema
        )
        block_counts = materialize(
            routed_queries.groupBy("cell").agg(
                F.ceil(F.count("*") / block_rows).alias("n_blocks")
            )
        )
        n_partitions = task_count(queries.sparkSession)
        query_side = routed_queries.join(block_counts, "cell").withColumn(
            "block", F.pmod(F.xxhash64("id", "vector"), "n_blocks")
        )
        index_side = self.lists.join(block_counts, "cell").withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        )
        query_side, index_side = (
            side.drop("n_blocks").repartition(n_partitions, "cell", "block")
            for side in (query_side, index_side)
        )
        cogroups = query_side.groupBy("cell", "block").cogroup(
            index_side.groupBy("cell", "block")
        )
        return cogroups.applyInArrow(
            scan_cell, "query_id long, vec_id long, score double"
        )


def _rows_per_block(settings: SearchSettings, dimensions: int) -> int:
    return max(1, settings.block_values // dimensions)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < np.inf)
    )
    return vectors.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _sample_vectors(
    vectors: DataFrame, row_count: int, limit: int, dimensions: int
) -> np.ndarray:
    """Sample at most ``limit`` of ``row_count`` vectors by id hash. Prefiltering avoids a large top-k in each task."""
    id_hash = F.pmod(F.xxhash64("id"), F.lit(1 << 62))
    fraction = min(1.0, 1.1 * limit / max(row_count, 1) + 16 / max(row_count, 1))
    sample = (
        vectors.filter(id_hash <= int(fraction * (1 << 62)))
        .orderBy(id_hash, "vector")
        .limit(limit)
        .toArrow()
    )
    return from_lists(sample["vector"].combine_chunks())[0].reshape(-1, dimensions)


def _spherical_k_means(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit distinct unit-length centroids, initialised from the first rows of a pseudo-randomly ordered sample."""
    if n_clusters < 2:
        return np.eye(1, sample.shape[1])
    unit_vectors = sample / np.abs(sample).max(1, keepdims=True)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    centroids = np.unique(unit_vectors[:n_clusters], axis=0)
    for _ in range(_K_MEANS_ITERATIONS):
        sums = 1e-6 * centroids
        for start in range(0, len(unit_vectors), _MAX_ROWS_PER_BATCH):
            batch = unit_vectors[start : start + _MAX_ROWS_PER_BATCH]
            np.add.at(sums, (batch @ centroids.T).argmax(1), batch)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    deduplicated = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)
