"""Byte-level language model using prediction by partial matching (Cleary and Witten, 1984; Moffat, 1990).

A byte is predicted from the longest context in which it was observed. Each longer context contributes
an escape probability, estimated by method C from its number of distinct successors, and those
successors are excluded from all shorter contexts. With update exclusion, a shorter context counts a
byte once for each longer context in which it was observed.

The context trie is stored as one table per depth, keyed by n-gram: the context bytes followed by the
predicted byte, packed into one integer. A node has at most 256 children or successors, so no step has
a hot key. The model is pretrained, so each distinct n-gram's log probability is fixed and computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.llm.arrays import mix64
from lotwatch.llm.counting import most_frequent, partial_sums, sum_over_keys
from lotwatch.llm.tables import materialize, select_texts
from lotwatch.llm.text import text_blocks, to_utf8

ORDER = 5
MAX_BROADCAST_NGRAMS = 1 << 20
# This byte never occurs in UTF-8. It pads the context at the start of a text and marks the end of the text.
BOUNDARY_BYTE = 0xFF


def ppm_scores(
    documents: DataFrame,
    is_training: Column,
    order: int = ORDER,
    max_broadcast_ngrams: int = MAX_BROADCAST_NGRAMS,
) -> DataFrame:
    """Score every text with an unpruned trie built from the rows where ``is_training`` is true.

    Returns one row per ``row_key`` (see ``sum_over_keys``) with ``score``, the log10 probability of the
    text's bytes and end marker, and ``bits_per_byte``. ASCII letters are lowercased and null texts are
    treated as empty. Without training rows, every byte costs 8 bits. At most ``max_broadcast_ngrams``
    log probabilities are broadcast; this limit does not affect the result.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6, for a gram to fit in 64 bits.")
    texts = select_texts(documents, is_training.eqNullSafe(True).alias("training"))
    ngram_counts = materialize(
        texts.mapInArrow(
            lambda batches: partial_sums(_count_ngrams(batches, order)),
            "gram long, n long, uses long",
        )
        .groupBy("gram")
        .agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))
    )
    log_probs = materialize(
        _with_probabilities(ngram_counts, order).select(
            F.col("gram").alias("key"), "uses", F.log10("p").alias("value")
        )
    )
    frequent_ngrams = most_frequent(log_probs, "uses", max_broadcast_ngrams)
    totals = sum_over_keys(
        documents, log_probs, frequent_ngrams, partial(_make_ngram_finder, order=order)
    )
    bits_per_byte = -F.col("total") * float(np.log2(10)) / F.col("n_keys")
    return totals.select(
        "row_key", F.col("total").alias("score"), bits_per_byte.alias("bits_per_byte")
    )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte and end marker, and each text's offset into that array."""
    data, offsets = to_utf8(pc.ascii_lower(texts))
    stream = np.concatenate(
        [np.zeros(7, np.uint8), np.insert(data, offsets[1:], BOUNDARY_BYTE)]
    )
    offsets = offsets + np.arange(len(offsets))
    ngrams = np.ndarray(offsets[-1], ">i8", stream, strides=(1,)) & (
        (1 << 8 * (order + 1)) - 1
    )
    for position in range(order):
        pad_indices = offsets[:-1][np.diff(offsets) > position] + position
        ngrams[pad_indices] |= (1 << 8 * (order + 1)) - (1 << 8 * (position + 1))
    return ngrams, offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.Table]:
    """Yield partial counts of each n-gram in the training texts (``n``) and in all texts (``uses``)."""
    for batch in batches:
        for is_training in (True, False):
            for block in text_blocks(
                [batch.filter(pc.equal(batch["training"], is_training))], 3 << 20
            ):
                ngrams, counts = np.unique(
                    _extract_ngrams(block["text"], order)[0], return_counts=True
                )
                yield pa.table(
                    {"gram": ngrams, "n": counts * is_training, "uses": counts}
                )


def _make_ngram_finder(frequent_ngrams: pa.Array, order: int):
    index = pd.Index(mix64(frequent_ngrams.to_numpy()))

    def find_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ngrams, offsets = _extract_ngrams(texts, order)
        positions = index.get_indexer(mix64(ngrams))
        return positions, offsets, ngrams[positions < 0]

    return find_ngrams


def _with_probabilities(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Add the probability ``p`` to each highest-order n-gram by traversing the trie from the root."""
    ngram, count = F.col("gram"), F.col("n")
    levels = [ngram_counts]
    for depth in range(order, 0, -1):
        suffix = ngram.bitwiseAND((1 << 8 * depth) - 1).alias("gram")
        levels.insert(
            0,
            materialize(
                levels[0].groupBy(suffix).agg(F.count_if(count > 0).alias("n"))
            ),
        )

    # ``total`` and ``kinds`` are the total and distinct successor counts of an n-gram's context. ``escaped``
    # is the byte's probability after escaping from that context, with those successors excluded.
    context_window = Window.partitionBy(F.shiftright(ngram, 8))
    successor_stats = {
        "total": F.sum(count).over(context_window),
        "kinds": F.count_if(count > 0).over(context_window),
    }
    nodes = (
        levels[0]
        .withColumns(successor_stats)
        .withColumn("escaped", F.when(count == 0, 1 / (256 - F.col("kinds"))))
    )
    for depth, level in enumerate(levels[1:], 1):
        parents = nodes.select(
            ngram.alias("suffix"),
            F.struct("n", "total", "kinds", "escaped").alias("parent"),
        )
        parent = F.col("parent")
        backoff_prob = _method_c(
            parent.n,
            parent.total - F.col("excluded"),
            parent.kinds - F.col("kinds"),
            parent.escaped,
        )
        nodes = (
            level.withColumn("suffix", ngram.bitwiseAND((1 << 8 * depth) - 1))
            .join(parents, "suffix")
            .withColumns(
                {
                    **successor_stats,
                    "excluded": F.sum(F.when(count > 0, parent.n).otherwise(0)).over(
                        context_window
                    ),
                }
            )
            .withColumn("escaped", F.when(count == 0, backoff_prob))
        )
    return nodes.withColumn(
        "p", _method_c(count, F.col("total"), F.col("kinds"), F.col("escaped"))
    )


def _method_c(
    count: Column, total: Column, n_distinct: Column, backoff_prob: Column
) -> Column:
    """Return the PPM method C probability. A context with no remaining successors escapes with probability 1."""
    return (
        F.when(count > 0, count / (total + n_distinct))
        .when(n_distinct > 0, backoff_prob * n_distinct / (total + n_distinct))
        .otherwise(backoff_prob)
    )
