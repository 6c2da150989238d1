"""Key counting and lookup for a corpus with a heavily skewed key distribution.

Counts are pre-aggregated within each task before the shuffle. For lookups, a bounded number of the
most frequent keys is broadcast, and only the rare keys go through a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.llm.arrays import row_sums, to_list_array
from lotwatch.llm.tables import row_key, materialize, select_texts
from lotwatch.llm.text import string_hashes, text_blocks

_MAX_BUFFERED_ROWS = 1 << 20
_ROWS_PER_BATCH = 1 << 16


def partial_sums(
    tables: Iterable[pa.Table], max_rows: int = _MAX_BUFFERED_ROWS
) -> Iterator[pa.RecordBatch]:
    """Sum integer columns grouped by the first column, in bounded memory. A key may be emitted more than once."""

    def sum_by_key(chunks: list[pa.Table]) -> pa.Table:
        table = pa.concat_tables(chunks)
        keys = table.column(0).combine_chunks().dictionary_encode()
        sums = (
            np.bincount(keys.indices.to_numpy(), column.to_numpy())
            for column in table.columns[1:]
        )
        return pa.table(
            [keys.dictionary, *(column.astype(np.int64) for column in sums)],
            table.column_names,
        )

    buffer = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) > max_rows:
            buffer = [sum_by_key(buffer)]
            if len(buffer[0]) > 0.7 * max_rows:
                yield from buffer.pop().to_batches(_ROWS_PER_BATCH)
    if buffer:
        yield from sum_by_key(buffer).to_batches(_ROWS_PER_BATCH)


def merge_partial_sums(partial_df: DataFrame) -> DataFrame:
    """Merge and materialize ``partial_sums`` output. Skips map-side aggregation, which each task has already done."""
    key, *value_cols = partial_df.columns
    return materialize(
        partial_df.repartition(key).groupBy(key).agg(*map(_sum_column, value_cols))
    )


def most_frequent(counts_df: DataFrame, count_col: str, max_rows: int) -> pa.Table:
    """Collect up to ``max_rows`` rows with the highest counts above 1, taking only whole log-scale count buckets."""
    repeated_df = counts_df.where(F.col(count_col) > 1)
    count_bucket = F.floor(8 * F.log2(count_col))
    min_bucket, total_rows = np.inf, 0
    for bucket, bucket_size in sorted(
        repeated_df.groupBy(count_bucket).count().collect(), reverse=True
    ):
        if (total_rows := total_rows + bucket_size) <= max_rows:
            min_bucket = bucket
    return repeated_df.where(count_bucket >= float(min_bucket)).toArrow()


def sum_over_keys(
    documents: DataFrame,
    lookup_df: DataFrame,
    frequent: pa.Table,
    make_finder: Callable,
) -> DataFrame:
    """Look up each ``key`` of each text in ``lookup_df`` and sum the ``value`` column per text.

    Returns one row per distinct ``row_key`` with the text's key count (``n_keys``), the number of matched
    keys (``n_found``) and the sum of their values (``total``). ``frequent`` holds the lookup rows to broadcast.
    ``make_finder(frequent_keys)`` returns a function that maps a block of texts to its keys' indices in
    ``frequent_keys`` (-1 if absent), each text's offset into those indices, and the unmatched keys.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast(
        (frequent["key"].combine_chunks(), np.append(frequent["value"].to_numpy(), 0.0))
    )

    def sum_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find_keys = make_finder(broadcast.value[0])
        values = broadcast.value[1]
        for block in text_blocks(batches):
            indices, offsets, rare_keys = find_keys(block["text"])
            rare_keys = to_list_array(
                rare_keys, np.searchsorted(np.flatnonzero(indices < 0), offsets)
            )
            columns = [
                block["row_key"],
                np.diff(offsets),
                row_sums(values[indices], offsets),
                rare_keys,
            ]
            yield pa.record_batch(columns, ["row_key", "n_keys", "total", "rare"])

    rare_type = f"array<{lookup_df.schema['key'].dataType.simpleString()}>"
    schema = f"row_key struct<doc_id: long, text_hash: int>, n_keys long, total double, rare {rare_type}"
    partial_df = materialize(
        select_texts(documents, row_key())
        .drop("doc_id")
        .mapInArrow(sum_frequent, schema)
    )
    rare_df = partial_df.select("row_key.*", F.explode("rare").alias("key")).join(
        lookup_df.select("key", "value"), "key"
    )
    return (
        partial_df.select(
            "row_key.*",
            "n_keys",
            (F.col("n_keys") - F.size("rare")).alias("n_found"),
            "total",
        )
        .union(rare_df.select("doc_id", "text_hash", F.lit(None), F.lit(1), "value"))
        .groupBy("doc_id", "text_hash")
        .agg(
            F.count("n_keys").alias("copies"),
            F.max("n_keys").alias("n_keys"),
            *map(_sum_column, ["n_found", "total"]),
        )
        .select(
            F.struct("doc_id", "text_hash").alias("row_key"),
            "n_keys",
            F.expr("n_found DIV copies").alias("n_found"),
            (F.col("total") / F.col("copies")).alias("total"),
        )
    )


def _sum_column(name: str) -> Column:
    return F.sum(name).alias(name)


class StringIndex:
    """Hash index over a fixed array of distinct strings. Unlike Arrow's lookup, it hashes the array only once."""

    def __init__(self, strings: pa.Array):
        hashes, first_indices = np.unique(string_hashes(strings), return_index=True)
        self._strings = strings
        self._hashes = pd.Index(hashes)
        self._places = np.append(first_indices, -1)

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return each string's index, or -1 if it is absent or its hash collides with an earlier indexed string."""
        indices = self._places[self._hashes.get_indexer(string_hashes(strings))]
        is_match = pc.equal(
            self._strings.take(pa.array(indices, mask=indices < 0)), strings
        ).fill_null(False)
        return np.where(is_match.to_numpy(zero_copy_only=False), indices, -1)
