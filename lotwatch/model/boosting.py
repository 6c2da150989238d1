"""Distributed gradient-boosted tree training, with a single code path for all data sizes.

Rows are binned into compact blocks, distributed across the executors and cached once. Each pass is
one Spark job, in which every block computes gradient sums for all unfinished trees of several
models. The sums are shuffled by tree batch, and the reduce task chooses the splits or leaf values.
Only those decisions are collected to the driver; histograms stay on the executors.

Per-row log-odds are stored in a separate, narrow, co-partitioned dataset, so the blocks are never
rewritten. Periodic reliable checkpoints of the log-odds limit recomputation after an executor is lost.
RDDs are used because planning a query for each pass would cost more than the pass itself.
"""

from __future__ import annotations

import gc
import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lotwatch.model.ensemble import Ensemble
from lotwatch.model.growth import Booster, BoostSettings, Decision, TreeBatch
from lotwatch.model.histograms import (
    SplitCandidates,
    SparseSums,
    TrainingTask,
    compute_gradient_sums,
    merge_sums,
    iter_training_rows,
    update_log_odds,
)
from lotwatch.operators.batches import rebatch, to_matrix
from lotwatch.operators.sampling import SEED, random_sort_key
from lotwatch.session import (
    run_concurrently,
    materialize,
    register_pickle_by_value,
    repartition_across_cores,
)

register_pickle_by_value(__name__)

T = TypeVar("T")

ROWS_PER_BLOCK = 16_384
MAX_BLOCKS_PER_TASK = 64
MIN_ROWS_PER_TASK = 2048
MIN_TASKS = 4
PASSES_PER_SNAPSHOT = 6
SNAPSHOTS_PER_CHECKPOINT = 4
SUMS_PER_MERGE = 16
REDUCE_TASKS = 3

# Maximum total number of histogram cells across the models that share a pass.
CELLS_PER_PASS = 1 << 21
CONCURRENT_PASSES = 4

# (model index within its group, tree batch ID within that model)
WaveKey = tuple[int, int]


@dataclass(frozen=True)
class FitSpec:
    """Training configuration for one model. Rows in ``held_out_fold``, if set, are excluded."""

    settings: BoostSettings
    positive_weight: float
    held_out_fold: int | None = None


def fit_ensembles(
    matrix_df: DataFrame,
    key: str,
    candidates: SplitCandidates,
    specs: Sequence[FitSpec],
) -> list[Ensemble]:
    """Train one ensemble per spec. The result is independent of row order and partitioning.

    Args:
        matrix_df: Rows with a unique ``key``, a 0/1 ``label``, ``features`` in the layout described by
            ``SplitCandidates``, and a ``fold`` if any spec holds one out.
        key: The column that seeds random sampling for each row.
        candidates: The candidate splits to evaluate.
        specs: The models to train.
    """
    ensembles = dict(
        itertools.chain(*fit_in_groups(matrix_df, key, candidates, specs, dict.items))
    )
    return [ensembles[index] for index in range(len(specs))]


def fit_in_groups(
    matrix_df: DataFrame,
    key: str,
    candidates: SplitCandidates,
    specs: Sequence[FitSpec],
    callback: Callable[[dict[int, Ensemble]], T],
) -> list[T]:
    """Train like ``fit_ensembles``, but return only the result of ``callback`` for each group of models.

    When a group finishes, ``callback`` receives its ensembles keyed by their index in ``specs``. Only
    the trees of running groups need to stay in memory, regardless of the number of models.
    """
    # Concurrent fits need fewer tasks each to saturate the cores, which also reduces shuffle volume.
    min_rows = min(MIN_ROWS_PER_TASK * len(specs), ROWS_PER_BLOCK)
    blocks, rows_per_task = _cache_blocks(matrix_df, key, candidates, min_rows)

    def train_group(group: dict[int, FitSpec]) -> T:
        return callback(
            dict(zip(group, _fit_group(blocks, candidates, list(group.values()))))
        )

    try:
        groups = _group_fits_by_passes(specs, candidates, rows_per_task)
        return run_concurrently(
            matrix_df.sparkSession,
            [partial(train_group, group) for group in groups],
            CONCURRENT_PASSES,
        )
    finally:
        blocks.unpersist()


def _cache_blocks(
    matrix_df: DataFrame, key: str, candidates: SplitCandidates, min_rows: int
) -> tuple[RDD, int]:
    """Return a cached, evenly partitioned RDD of blocks keyed by ID, and the number of rows per partition."""
    train_df = matrix_df.select(
        "label",
        "features",
        random_sort_key(key, "boosting", SEED).alias("draw"),
        F.col("fold") if "fold" in matrix_df.columns else F.lit(0).alias("fold"),
    )
    dtypes = {
        "cells": candidates.cell_type,
        "label": np.uint8,
        "fold": np.int16,
        "draw": np.uint64,
    }

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, ROWS_PER_BLOCK):
            arrays = {
                name: batch[name].to_numpy() for name in ("label", "fold", "draw")
            }
            arrays["cells"] = candidates.cells(to_matrix(batch["features"]))
            yield pa.record_batch(
                {
                    name: [arrays[name].astype(dtype).tobytes()]
                    for name, dtype in dtypes.items()
                }
            )

    def deserialize_blocks(
        partition: Iterable[tuple[int, Row]],
    ) -> Iterator[tuple[int, dict]]:
        """Deserialize blocks in ID order and merge small ones, since each would add histograms to every shuffle."""
        rows_by_id = dict(sorted(partition, key=itemgetter(0)))
        arrays = {
            name: np.frombuffer(
                b"".join(row[name] for row in rows_by_id.values()), dtype
            )
            for name, dtype in dtypes.items()
        }
        arrays["cells"] = arrays["cells"].reshape(-1, len(candidates.first))
        for block_id, start in zip(
            rows_by_id, range(0, len(arrays["label"]), ROWS_PER_BLOCK)
        ):
            yield block_id, {
                name: values[start : start + ROWS_PER_BLOCK]
                for name, values in arrays.items()
            }

    serialized_df = materialize(
        repartition_across_cores(train_df).mapInArrow(
            serialize_blocks, ", ".join(f"{name} binary" for name in dtypes)
        )
    )
    block_count, row_count = serialized_df.agg(
        F.count("*"), F.sum(F.length("label"))
    ).first()
    parallelism = min(
        matrix_df.sparkSession.sparkContext.defaultParallelism,
        max(MIN_TASKS, row_count // min_rows),
    )
    num_partitions = max(
        min(block_count, parallelism), math.ceil(block_count / MAX_BLOCKS_PER_TASK)
    )
    indexed_rdd = serialized_df.rdd.zipWithIndex().map(itemgetter(1, 0))
    blocks = indexed_rdd.partitionBy(num_partitions).mapPartitions(
        deserialize_blocks, preservesPartitioning=True
    )
    return blocks.persist(StorageLevel.MEMORY_AND_DISK), math.ceil(
        row_count / num_partitions
    )


def _group_fits_by_passes(
    specs: Sequence[FitSpec], candidates: SplitCandidates, rows_per_task: int
) -> Iterator[dict[int, FitSpec]]:
    """Group specs that need a similar number of passes, limiting each group's total histogram size."""
    group, group_cells = {}, 0
    for index, spec in sorted(
        enumerate(specs), key=lambda item: -item[1].settings.n_estimators
    ):
        depth = spec.settings.max_depth
        filled_cells = min(
            2 ** (depth - 1) * candidates.count,
            depth * rows_per_task * len(candidates.first),
        )
        model_cells = max(spec.settings.look_ahead, 1) * filled_cells
        if group and group_cells + model_cells > CELLS_PER_PASS:
            yield group
            group, group_cells = {}, 0
        group[index], group_cells = spec, group_cells + model_cells
    yield group


def _fit_group(
    blocks: RDD, candidates: SplitCandidates, specs: Sequence[FitSpec]
) -> list[Ensemble]:
    boosters = [Booster(candidates, spec.settings) for spec in specs]
    applied_counts, snapshots, rows, reducer = (
        [0] * len(specs),
        [],
        blocks,
        _HistogramReducer(),
    )
    try:
        for pass_number in itertools.count(1):
            pending = {
                model: tree_batches
                for model, booster in enumerate(boosters)
                if (tree_batches := booster.ask())
            }
            tasks = [
                TrainingTask(
                    model,
                    boosters[model].finished[applied_counts[model] :],
                    {
                        batch_id: batch.question
                        for batch_id, batch in tree_batches.items()
                    },
                    specs[model].settings.subsample,
                    specs[model].positive_weight,
                    specs[model].held_out_fold,
                )
                for model, tree_batches in pending.items()
            ]
            if not tasks:
                return [booster.ensemble() for booster in boosters]

            if pass_number % PASSES_PER_SNAPSHOT == 0:
                snapshots.append(
                    rows.mapPartitions(
                        partial(_snapshot_log_odds, candidates, tasks),
                        preservesPartitioning=True,
                    )
                )
                snapshots[-1].persist(StorageLevel.MEMORY_AND_DISK)
                if pass_number % (PASSES_PER_SNAPSHOT * SNAPSHOTS_PER_CHECKPOINT) == 0:
                    snapshots[-1].checkpoint()
                # A union of co-partitioned RDDs concatenates matching partitions without a shuffle.
                rows = snapshots[-1].union(blocks)
                applied_counts = [len(booster.finished) for booster in boosters]
                tasks = [task._replace(finished=[]) for task in tasks]

            tree_batches = {
                (model, batch_id): batch
                for model, batches in pending.items()
                for batch_id, batch in batches.items()
            }
            for (model, batch_id), decision in _one_pass(
                rows, candidates, tasks, tree_batches, reducer
            ):
                boosters[model].learn(batch_id, decision)
            while len(snapshots) > 1:
                snapshots.pop(0).unpersist()
    finally:
        reducer.close()
        for snapshot in snapshots:
            snapshot.unpersist()


def _one_pass(
    rows: RDD,
    candidates: SplitCandidates,
    tasks: Sequence[TrainingTask],
    tree_batches: Mapping[WaveKey, TreeBatch],
    reducer: _HistogramReducer,
) -> list[tuple[WaveKey, Decision]]:
    """Aggregate gradient sums over all rows and return the decision for each tree batch."""

    def sum_blocks(
        partition: Iterable[tuple[int, dict]],
    ) -> Iterator[tuple[WaveKey, SparseSums]]:
        return _added(
            ((task.model, batch_id), sums)
            for _, block, log_odds in _join_blocks_with_log_odds(partition)
            for task, training_rows in iter_training_rows(block, tasks)
            for batch_id, sums in compute_gradient_sums(
                candidates, training_rows, log_odds, task
            )
        )

    def add_merge_key(
        partition_id: int, sums: Iterable[tuple[WaveKey, SparseSums]]
    ) -> Iterator[tuple[int, tuple[WaveKey, SparseSums]]]:
        return ((partition_id // SUMS_PER_MERGE, item) for item in sums)

    sums, num_partitions = rows.mapPartitions(sum_blocks), rows.getNumPartitions()
    while num_partitions > SUMS_PER_MERGE:
        num_partitions = math.ceil(num_partitions / SUMS_PER_MERGE)
        sums = (
            sums.mapPartitionsWithIndex(add_merge_key)
            .partitionBy(num_partitions)
            .values()
            .mapPartitions(_added)
        )
    return reducer.decide(sums, tree_batches)


class _HistogramReducer:
    """Reduces gradient sums to decisions on the executors and caches the histograms for the next pass.

    Shuffle files are deleted as soon as they are read, since keeping them for all passes would fill the disk.
    Checkpointing the histograms limits how many passes are recomputed if an executor is lost.
    """

    def __init__(self) -> None:
        self._passes = 0
        self._latest: RDD | None = None
        self._saved: RDD | None = None

    def decide(
        self, sums: RDD, tree_batches: Mapping[WaveKey, TreeBatch]
    ) -> list[tuple[WaveKey, Decision]]:
        # A tree batch always maps to the same partition, where the union puts its parent histograms before its sums.
        totals = sums.partitionBy(REDUCE_TASKS, sum).mapPartitions(
            _added, preservesPartitioning=True
        )
        previous, self._passes = self._latest, self._passes + 1
        combined = previous.union(totals) if previous else totals
        self._latest = combined.mapPartitions(
            partial(_compute_decisions, tree_batches), preservesPartitioning=True
        )
        self._latest.persist(StorageLevel.MEMORY_AND_DISK)
        if should_checkpoint := self._passes % PASSES_PER_SNAPSHOT == 0:
            self._latest.checkpoint()
        try:
            decisions = self._latest.mapValues(itemgetter("decision")).collect()
        finally:
            totals.cleanShuffleDependencies()
            if previous:
                previous.unpersist()
        if should_checkpoint:
            self._drop_checkpoint()
            self._saved = self._latest
        return decisions

    def close(self) -> None:
        if self._latest:
            self._latest.unpersist()
        self._drop_checkpoint()

    def _drop_checkpoint(self) -> None:
        """Delete the last checkpoint written by ``decide``. Spark would only do so on garbage collection, if at all."""
        if self._saved:
            sc = self._saved.context
            path = sc._jvm.org.apache.hadoop.fs.Path(self._saved.getCheckpointFile())
            path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def _compute_decisions(
    tree_batches: Mapping[WaveKey, TreeBatch],
    partition: Iterable[tuple[WaveKey, dict | SparseSums]],
) -> Iterator[tuple[WaveKey, dict]]:
    """Yield each tree batch's ``decision`` and ``parents``. The previous pass's results must precede all sums."""
    _exclude_modules_from_gc()
    previous_parents = {}
    for key, value in partition:
        if isinstance(value, dict):
            previous_parents[key] = value["parents"]
        else:
            decision, parents = tree_batches[key].decide(
                value, previous_parents.pop(key, None)
            )
            yield key, {"decision": decision, "parents": parents}


def _exclude_modules_from_gc() -> None:
    """Freeze existing objects: Python workers run a full GC after each task, and scanning modules costs more than a pass."""
    if not gc.get_freeze_count():
        gc.freeze()


def _added(
    partition: Iterable[tuple[WaveKey, SparseSums]],
) -> Iterator[tuple[WaveKey, SparseSums]]:
    _exclude_modules_from_gc()
    totals = {}
    for key, sums in partition:
        totals[key] = merge_sums(totals[key], sums) if key in totals else sums
    while totals:
        yield totals.popitem()


def _snapshot_log_odds(
    candidates: SplitCandidates,
    tasks: Sequence[TrainingTask],
    partition: Iterable[tuple[int, dict]],
) -> Iterator[tuple[int, dict]]:
    for block_id, block, log_odds in _join_blocks_with_log_odds(partition):
        task_rows = iter_training_rows(block, tasks)
        yield block_id, {
            task.model: update_log_odds(candidates, rows, log_odds, task)
            for task, rows in task_rows
        }


def _join_blocks_with_log_odds(
    partition: Iterable[tuple[int, dict]],
) -> Iterator[tuple[int, dict, dict]]:
    """Yield each block's ID, rows and stored log-odds per model. Log-odds records must precede all blocks."""
    log_odds_by_block = {}
    for block_id, value in partition:
        if "cells" in value:
            yield block_id, value, log_odds_by_block.pop(block_id, {})
        else:
            log_odds_by_block[block_id] = value
