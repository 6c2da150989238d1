"""Find candidate pairs of set families for a similarity join, using posting lists with block skipping.

Each entry represents a shingle in a set's prefix. The later its position, the fewer shingles remain
to overlap, and so the smaller its ``reach``: the maximum size of a similar set if this is their first
shared shingle. A posting list is split into blocks of equal set size, each sorted by position. A probe
scans only the blocks whose set size is at most its ``reach``, and stops scanning a block at the first
entry whose ``reach`` is below the probe's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.llm.arrays import (
    slice_by_weight,
    offsets_to_row_indices,
    run_start_mask,
    concat_ranges,
    rebatch_by_group,
)
from lotwatch.llm.tables import materialize
from lotwatch.operators.frames import skew_join

_MAX_PAIRS_PER_BATCH = 1 << 19


def candidate_family_pairs(
    profiles: DataFrame, percent: int, chunk_size: int
) -> DataFrame:
    """Return the family pairs ``a < b`` that pass the prefix, length and position filters."""
    max_overlap = F.col("size") - F.greatest(
        F.col("position") - F.col("need") + 1, F.lit(0)
    )
    entries = profiles.select(
        "family",
        "size",
        "need",
        "n_rare",
        F.posexplode("prefix").alias("position", "token"),
    )
    entries = entries.withColumn(
        "reach",
        F.call_function("div", max_overlap * (100 + percent), F.lit(percent))
        - F.col("size"),
    )
    is_rare = F.col("position") < F.col("n_rare")
    columns = ["family", "size", "reach", "need"]

    # Rare shingles have short posting lists. The other lists are reduced to one entry per family and split
    # into chunks; each chunk pair becomes a separate posting list whose two sides probe each other.
    common_entries = materialize(
        entries.filter(~is_rare)
        .groupBy("token", "family")
        .agg(
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
            F.min("need").alias("need"),
        )
    )
    postings = entries.filter(is_rare).select("token", F.lit(0).alias("side"), *columns)
    postings = postings.union(
        _replicate_to_chunk_pairs(common_entries, chunk_size).select(
            "token", "side", *columns
        )
    )
    return (
        postings.repartition("token")
        .sortWithinPartitions("token")
        .mapInArrow(_probe_posting_lists, "a long, b long, need int")
        .groupBy("a", "b")
        .agg((F.count("*") >= F.min("need")).alias("enough"))
        .filter("enough")
        .drop("enough")
    )


def _replicate_to_chunk_pairs(entries: DataFrame, chunk_size: int) -> DataFrame:
    """Replicate each entry to every chunk pair that includes its chunk.

    The smaller set of a pair must have ``reach >= size``. Entries too late in the prefix for that, such as
    those of a widely quoted passage, go into separate chunks that are never paired with each other.
    """
    is_early = F.col("reach") >= F.col("size")
    chunk_counts = entries.groupBy("token").agg(
        F.ceil(F.count_if(is_early) / chunk_size).alias("n_early"),
        F.ceil(F.count_if(~is_early) / chunk_size).alias("n_late"),
    )
    n_early, n_late, own_chunk, other_chunk = map(
        F.col, ["n_early", "n_late", "own", "other"]
    )
    entry_hash = F.xxhash64("family", "token")
    return (
        skew_join(entries, chunk_counts.filter(n_early > 0), ["token"])
        .withColumn(
            "own",
            F.when(is_early, F.pmod(entry_hash, n_early)).otherwise(
                n_early + F.pmod(entry_hash, n_late)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0), n_early + F.when(is_early, n_late).otherwise(0) - 1
                )
            ),
        )
        .withColumn(
            "token",
            F.xxhash64(
                "token",
                F.least(own_chunk, other_chunk),
                F.greatest(own_chunk, other_chunk),
            ),
        )
        .withColumn("side", F.signum(own_chunk - other_chunk).cast("int"))
    )


def _probe_posting_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, ["token"]):
        list_ids = offsets_to_row_indices(offsets)
        rows = np.flatnonzero(np.diff(offsets)[list_ids] > 1)
        rows = rows[np.lexsort((batch["family"].to_numpy()[rows], list_ids[rows]))]
        side, family, size, size_limit, min_matches = (
            batch[name].to_numpy()[rows]
            for name in ("side", "family", "size", "reach", "need")
        )
        group_starts = np.flatnonzero(run_start_mask(list_ids[rows], family))
        side = side[group_starts]
        family = family[group_starts]
        min_matches = np.minimum.reduceat(min_matches, group_starts)
        size = np.minimum.reduceat(size, group_starts)
        size_limit = np.maximum.reduceat(size_limit, group_starts)
        for left, right in size_compatible_pairs(
            list_ids[rows][group_starts], size, size_limit
        ):
            sides_compatible = side[left] + side[right] == 0
            left = left[sides_compatible]
            right = right[sides_compatible]
            pair = np.sort([family[left], family[right]], axis=0)
            yield pa.record_batch(
                {
                    "a": pair[0],
                    "b": pair[1],
                    "need": np.minimum(min_matches[left], min_matches[right]),
                }
            )


def size_compatible_pairs(
    list_ids: np.ndarray, sizes: np.ndarray, size_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of entries in the same posting list whose sizes are within each other's limit.

    Incompatible pairs are never enumerated.
    """
    order = np.lexsort((-size_limits, sizes, list_ids))
    list_ids = list_ids[order]
    sizes = sizes[order]
    size_limits = size_limits[order]
    is_block_start = run_start_mask(list_ids, sizes)
    block_starts = np.flatnonzero(is_block_start)
    block_ids = np.cumsum(is_block_start) - 1
    size_keys = (list_ids << 32 | sizes)[block_starts]
    position_keys = (block_ids << 32) - size_limits
    n_blocks = (
        np.searchsorted(size_keys, list_ids << 32 | size_limits, "right") - block_ids
    ).clip(0)

    for entry_slice in slice_by_weight(n_blocks, _MAX_PAIRS_PER_BATCH):
        probes = np.repeat(
            np.arange(entry_slice.start, entry_slice.stop), n_blocks[entry_slice]
        )
        blocks = concat_ranges(block_ids[entry_slice], n_blocks[entry_slice])
        starts = np.maximum(block_starts[blocks], probes + 1)
        counts = (
            np.searchsorted(position_keys, (blocks << 32) - sizes[probes], "right")
            - starts
        ).clip(0)
        for probe_slice in slice_by_weight(counts, _MAX_PAIRS_PER_BATCH):
            yield order[np.repeat(probes[probe_slice], counts[probe_slice])], order[
                concat_ranges(starts[probe_slice], counts[probe_slice])
            ]
