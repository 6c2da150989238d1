"""Word shingle sets for documents, and the per-set metadata needed for prefix filtering."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
    concat_ranges,
    to_list_array,
)
from lotwatch.llm.text import split_on_whitespace, text_blocks, ngram_hashes

# Extend a prefix of rare shingles by this count plus this percentage of the set size. Candidate pairs must
# then share that many prefix shingles, which filters out chance overlaps and quoted passages.
EXTRA_HITS, EXTRA_PERCENT = 4, 2

_SKETCH_BITS = 22
_SKETCH_STRIPES = 64
_PROFILE_SCHEMA = (
    "doc_id long, text_hash int, size long, fingerprint struct<low: long, high: long>, "
    "family long, oddness long, need int, n_rare int, prefix array<long>"
)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct, sorted 64-bit shingle hashes, and the per-text offsets.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """
    words = split_on_whitespace(texts)
    lengths = np.diff(words.offsets)
    starts = lengths_to_offsets(np.maximum(lengths, width))
    padded_hashes = np.zeros(starts[-1], np.uint64)
    padded_hashes[concat_ranges(starts[:-1], lengths)] = words.hashes()

    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = ngram_hashes(padded_hashes, width)[
        concat_ranges(starts[:-1], counts)
    ].view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    distinct_indices = np.flatnonzero(
        run_start_mask(shingles, offsets_to_row_indices(offsets))
    )
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def build_set_profiles(texts_df: DataFrame, width: int, percent: int) -> DataFrame:
    """Compute the shingle set ``size``, ``fingerprint`` and ``prefix`` of each (doc_id, text_hash, text) row.

    Shingles are ordered by corpus frequency, and the prefix starts with the ``n_rare`` shingles at the
    lowest frequency level. The prefixes of two similar sets overlap by at least the smaller ``need``.

    ``family`` is a prefix shingle that near-duplicates are likely to share, and ``oddness`` is the
    number of rarer shingles. They only affect how work is grouped, never the results.
    """
    levels_bc = texts_df.sparkSession.sparkContext.broadcast(
        _frequency_levels(texts_df, width)
    )

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            shingles, offsets = shingle_sets(block["text"], width)
            starts, sizes = offsets[:-1], np.diff(offsets)
            fingerprint_parts = [
                row_sums(mix64(variant), offsets).view(np.int64)
                for variant in (shingles, ~shingles)
            ]

            sort_keys = (
                offsets_to_row_indices(offsets) << 8
                | levels_bc.value[_sketch_buckets(shingles)]
            )
            order = np.argsort(sort_keys, kind="stable")
            shingles, sort_keys = np.append(shingles[order], 0), np.append(
                sort_keys[order], len(sizes) << 8
            )
            n_rare = (
                np.searchsorted(sort_keys, np.arange(len(sizes)) << 8, "right") - starts
            )

            min_overlap = -(-percent * sizes // 100)
            required_hits = np.minimum(
                EXTRA_HITS + EXTRA_PERCENT * sizes // 100, min_overlap
            )
            required_hits = np.where(
                n_rare >= sizes - min_overlap + required_hits, required_hits, 1
            )
            prefix_lengths = sizes - min_overlap + required_hits
            # Similar sets of equal size must overlap by this index. ``family`` is the first shingle at its level.
            overlap_bound = sizes + (-2 * percent * sizes // (100 + percent))
            family_indices = np.searchsorted(
                sort_keys, sort_keys[starts + overlap_bound]
            )
            columns = {
                "doc_id": block["doc_id"],
                "text_hash": block["text_hash"],
                "size": sizes,
                "fingerprint": pa.StructArray.from_arrays(
                    fingerprint_parts, ["low", "high"]
                ),
                "family": shingles[family_indices],
                "oddness": family_indices - starts,
                "need": required_hits.astype(np.int32),
                "n_rare": n_rare.astype(np.int32),
                "prefix": to_list_array(
                    shingles[concat_ranges(starts, prefix_lengths)],
                    lengths_to_offsets(prefix_lengths),
                ),
            }
            yield pa.record_batch(columns)

    return texts_df.mapInArrow(profile_batches, _PROFILE_SCHEMA)


def _sketch_buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> 20) & ((1 << _SKETCH_BITS) - 1)


def _frequency_levels(texts_df: DataFrame, width: int) -> np.ndarray:
    """Count shingles in a fixed number of hash buckets and return each bucket's log2 frequency level.

    Level 0 is the noise floor. Any shingle ordering gives exact results, so collisions only add a little work.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _SKETCH_BITS, np.uint32)
        for block in text_blocks(batches):
            np.add.at(
                counts,
                _sketch_buckets(shingle_sets(block["text"], width)[0]),
                np.uint32(1),
            )
        stripes = [
            pa.compress(stripe.data, "zstd", asbytes=True)
            for stripe in np.split(counts, _SKETCH_STRIPES)
        ]
        yield pa.record_batch({"stripe": np.arange(_SKETCH_STRIPES), "counts": stripes})

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for stripe, compressed in zip(batch["stripe"].to_pylist(), batch["counts"]):
                counts = pa.decompress(
                    compressed.as_buffer(),
                    (4 << _SKETCH_BITS) // _SKETCH_STRIPES,
                    "zstd",
                )
                sums[stripe] = np.frombuffer(counts, np.uint32).astype(
                    np.int64
                ) + sums.get(stripe, 0)
        for stripe, counts in sums.items():
            yield pa.record_batch(
                {"stripe": [stripe], "counts": [counts.astype(np.float32).tobytes()]}
            )

    schema = "stripe long, counts binary"
    stripes_df = (
        texts_df.select("text")
        .mapInArrow(count_shingles, schema)
        .repartition(F.col("stripe"))
        .mapInArrow(merge_counts, schema)
    )
    counts = np.zeros(
        (_SKETCH_STRIPES, (1 << _SKETCH_BITS) // _SKETCH_STRIPES), np.float32
    )
    for stripe, merged_counts in stripes_df.collect():
        counts[stripe] = np.frombuffer(merged_counts, np.float32)
    noise_floor = np.median(counts)
    thresholds = noise_floor + (16 + 6 * np.sqrt(noise_floor)) * 2.0 ** np.arange(64)
    return np.concatenate(
        [np.searchsorted(thresholds, stripe).astype(np.uint8) for stripe in counts]
    )
