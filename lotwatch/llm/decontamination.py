"""Benchmark contamination detection using approximate string matching.

If an item is split into ``k + 1`` seeds, any match with at most ``k`` edits contains one seed unchanged.
Tasks therefore search for exact seeds and verify only the text around each hit, using Myers' bit-parallel
edit distance ("A fast bit-vector algorithm for approximate string matching", 1999). No match within
the edit budget is missed. Edits are counted in words; case, spacing and punctuation are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.llm.arrays import slice_by_weight, run_start_mask, concat_ranges
from lotwatch.llm.tables import materialize, sanitize_text
from lotwatch.llm.text import split_alphanumeric, text_blocks, ngram_hashes
from lotwatch.operators.ordering import with_running_totals

ERROR_PERCENT = 20
MIN_WORDS = 8
MAX_INDEX_BYTES = 32 << 20

# Maximum number of leading words used as a seed's lookup key.
_MAX_KEY_WORDS = 5
_BITMAP_BITS = 22
_MAX_HITS_PER_BATCH = 1 << 18
_LEAK_TYPE = pa.struct(
    [("distance", pa.int32()), ("item_id", pa.int64()), ("last_word", pa.int64())]
)
_LEAKS_SCHEMA = "array<struct<distance: int, item_id: long, last_word: long>>"


def with_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    output_col: str = "leaks",
    error_percent: int = ERROR_PERCENT,
    min_words: int = MIN_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return ``documents`` with ``output_col`` listing the ``benchmark`` items found in each row's ``text``.

    An item of ``m`` words matches with up to ``m * error_percent // 100`` substitutions, deletions or insertions.
    Each leak has the minimum ``distance``, the ``item_id``, and the zero-based ``last_word`` of the first match at
    that distance; leaks are sorted by distance. Null or empty texts have no leaks. Null items are ignored, as are
    items shorter than ``min_words``, which would match by chance. Benchmark rows are deduplicated.

    The texts are never shuffled. Items are broadcast in chunks of about ``max_index_bytes``, and each
    additional chunk costs another pass over the documents.
    """
    if not 0 <= error_percent < 100 or min_words < 1:
        raise ValueError(
            "error_percent must be from 0 to 99, and min_words at least 1."
        )
    df = documents.withColumn(output_col, F.array().cast(_LEAKS_SCHEMA))
    for chunk_idx, items in enumerate(
        _collect_benchmark_chunks(benchmark, max_index_bytes)
    ):
        broadcast_index = documents.sparkSession.sparkContext.broadcast(
            _build_seed_index(items, error_percent, min_words)
        )
        leaks = _make_leak_udf(broadcast_index)(sanitize_text())
        df = (materialize(df) if chunk_idx else df).withColumn(
            output_col, F.array_sort(F.concat(output_col, leaks))
        )
    return df


def _collect_benchmark_chunks(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[pa.Table]:
    items_df = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).dropna(subset="text")
    items_df = items_df.distinct().withColumn("size", F.octet_length("text") + 8)
    total_bytes = items_df.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= max_bytes:
        yield items_df.toArrow()
        return
    cumulative_df = materialize(
        with_running_totals(items_df, [], ["item_id", "text"], ["size"])
    )
    for start in range(0, total_bytes, max_bytes):
        if (
            chunk := cumulative_df.filter(
                F.col("running_size").between(start + 1, start + max_bytes)
            ).toArrow()
        ).num_rows:
            yield chunk


def _build_seed_index(items: pa.Table, error_percent: int, min_words: int) -> dict:
    """Build an index of the items' word hashes, edit budgets, and sorted seed keys grouped by key width."""
    words = split_alphanumeric(items["text"].combine_chunks())
    hashes = words.hashes()
    lengths = np.diff(words.offsets)
    max_edits = lengths * error_percent // 100
    n_seeds = np.where(lengths >= min_words, max_edits + 1, 0)
    item_idx = np.repeat(np.arange(len(n_seeds)), n_seeds)
    seed_idx = concat_ranges(np.zeros_like(n_seeds), n_seeds)
    seed_starts = seed_idx * lengths[item_idx] // n_seeds[item_idx]
    widths = np.minimum(
        (seed_idx + 1) * lengths[item_idx] // n_seeds[item_idx] - seed_starts,
        _MAX_KEY_WORDS,
    )

    seeds_by_width = {}
    bitmap = np.zeros(1 << _BITMAP_BITS, bool)
    for width in np.unique(widths).tolist():
        selected = np.flatnonzero(widths == width)
        keys = ngram_hashes(hashes, width)[
            words.offsets[item_idx[selected]] + seed_starts[selected]
        ]
        selected = selected[np.argsort(keys)]
        seeds_by_width[width] = (
            np.sort(keys),
            item_idx[selected],
            seed_starts[selected],
        )
        bitmap[_bitmap_indices(keys)] = True
    ids = items["item_id"].to_pylist()
    return dict(
        ids=ids,
        words=hashes,
        offsets=words.offsets,
        budgets=max_edits,
        pieces=seeds_by_width,
        sieve=bitmap,
    )


def _bitmap_indices(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - _BITMAP_BITS)).view(np.int64)


def _make_leak_udf(broadcast_index):
    def find_leaks(texts: pa.Array) -> pa.Array:
        blocks = text_blocks([pa.record_batch({"text": texts})])
        return pa.array(
            [
                leaks
                for block in blocks
                for leaks in _search_index(broadcast_index.value, block["text"])
            ],
            pa.list_(_LEAK_TYPE),
        )

    # Mark the UDF as nondeterministic so Spark does not evaluate it twice when filtering on its result.
    return F.arrow_udf(find_leaks, _LEAKS_SCHEMA).asNondeterministic()


def _search_index(index: dict, texts: pa.Array) -> list[list[tuple]]:
    words = split_alphanumeric(texts)
    hashes = words.hashes()
    best_matches = [{} for _ in range(len(texts))]
    for text_idx, item_idx, start, stop in _candidate_spans(
        index, hashes, words.offsets
    ):
        pattern = index["words"][
            index["offsets"][item_idx] : index["offsets"][item_idx + 1]
        ]
        distance, end = closest_match(pattern.tolist(), hashes[start:stop].tolist())
        if distance <= index["budgets"][item_idx]:
            match = (distance, start + end - int(words.offsets[text_idx]))
            best_matches[text_idx][item_idx] = min(
                best_matches[text_idx].get(item_idx, match), match
            )
    return [
        [
            (distance, index["ids"][item_idx], end)
            for item_idx, (distance, end) in matches.items()
        ]
        for matches in best_matches
    ]


def _candidate_spans(
    index: dict, hashes: np.ndarray, offsets: np.ndarray
) -> Iterator[list[int]]:
    """Yield ``[text_idx, item_idx, start, stop]`` for the word spans around seed hits that may contain an item."""
    spans = np.empty((0, 4), np.int64)
    for width, (keys, seed_items, seed_starts) in index["pieces"].items():
        ngrams = ngram_hashes(hashes, width)
        positions = np.flatnonzero(index["sieve"][_bitmap_indices(ngrams)])
        first_seed = np.searchsorted(keys, ngrams[positions])
        n_hits = np.searchsorted(keys, ngrams[positions], "right") - first_seed
        for batch in slice_by_weight(n_hits, _MAX_HITS_PER_BATCH):
            seed_idx = concat_ranges(first_seed[batch], n_hits[batch])
            hit_pos = np.repeat(positions[batch], n_hits[batch])
            item_idx = seed_items[seed_idx]
            text_idx = np.searchsorted(offsets, hit_pos, "right") - 1
            item_start = hit_pos - seed_starts[seed_idx]
            max_edits = index["budgets"][item_idx]
            start = np.maximum(item_start - max_edits, offsets[text_idx])
            stop = np.minimum(
                item_start
                + max_edits
                + index["offsets"][item_idx + 1]
                - index["offsets"][item_idx],
                offsets[text_idx + 1],
            )
            spans = _merge_overlapping_spans(
                np.vstack([spans, np.column_stack([text_idx, item_idx, start, stop])])
            )
            if len(spans) > _MAX_HITS_PER_BATCH:
                yield from spans.tolist()
                spans = spans[:0]
    yield from spans.tolist()


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans of the same text and item, so that repetitive text is verified only once."""
    spans = spans[np.lexsort((spans[:, 2], spans[:, 1]))]
    text_idx, item_idx, start, stop = spans.T
    group_starts = np.flatnonzero(
        run_start_mask(text_idx, item_idx) | (start > np.roll(stop, 1))
    )
    return np.column_stack(
        [spans[group_starts, :3], np.maximum.reduceat(stop, group_starts)]
    )


def closest_match(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, and the first such match's end.

    ``pattern`` must be non-empty. Bit ``i`` of ``v_pos`` or ``v_neg`` marks a vertical delta of +1 or -1 at DP row ``i``.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    last_row_bit = 1 << (len(pattern) - 1)
    all_rows_mask = (1 << len(pattern)) - 1
    v_pos = all_rows_mask
    v_neg = 0
    distance = len(pattern)
    min_distance, end = distance, -1
    for position, symbol in enumerate(text):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & last_row_bit) - bool(h_neg & last_row_bit)
        h_pos <<= 1
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos)) & all_rows_mask
        v_neg = h_pos & diag_zero & all_rows_mask
        if distance < min_distance:
            min_distance, end = distance, position
    return min_distance, end
