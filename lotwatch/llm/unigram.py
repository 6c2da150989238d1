"""Smoothed word-level unigram model, used as the baseline for other language models."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.llm.counting import (
    StringIndex,
    most_frequent,
    partial_sums,
    sum_over_keys,
)
from lotwatch.llm.tables import materialize, select_texts
from lotwatch.llm.text import split_on_whitespace, text_blocks

SMOOTHING = 0.1
MAX_BROADCAST_WORDS = 1 << 19
_MAX_BROADCAST_WORD_BYTES = 48


def unigram_scores(
    documents: DataFrame,
    is_training: Column,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Score every text using exact token counts from the rows that match ``is_training``.

    Each text is tokenized into ASCII-lowercased words followed by an end token; a null text has only
    the end token. Returns one row per ``row_key`` (see ``sum_over_keys``) with ``n_tokens``, ``n_known``
    (in-vocabulary tokens), ``train_tokens`` and ``base_score`` (the sum of the tokens' log10 probabilities).
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (split_on_whitespace(block["text"]) for block in text_blocks(batches))
        return partial_sums(
            pa.table({"key": words.distinct, "n": np.bincount(words.codes)})
            for words in blocks
        )

    train_df = select_texts(documents.filter(is_training))
    counts_df = materialize(
        train_df.mapInArrow(count_words, "key string, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )
    end_token_count = train_df.count()
    word_count, vocab_size = counts_df.agg(
        F.zeroifnull(F.sum("n")), F.count("*")
    ).first()
    log_total = math.log10(
        word_count
        + end_token_count
        + SMOOTHING * (vocab_size + bool(end_token_count) + 1)
    )

    # Score known words relative to an out-of-vocabulary word, so unmatched words need no lookup entry.
    gains_df = counts_df.select(
        "key", "n", F.log10(F.col("n") / SMOOTHING + 1).alias("value")
    )
    frequent_words = most_frequent(
        gains_df.filter(F.octet_length("key") <= _MAX_BROADCAST_WORD_BYTES),
        "n",
        max_broadcast_words,
    )
    sums_df = sum_over_keys(documents, gains_df, frequent_words, _make_word_finder)

    n_tokens = F.col("n_keys") + 1
    end_token_gain = math.log10(end_token_count / SMOOTHING + 1)
    return sums_df.select(
        "row_key",
        n_tokens.alias("n_tokens"),
        (F.col("n_found") + int(end_token_count > 0)).alias("n_known"),
        F.lit(word_count + end_token_count).cast("long").alias("train_tokens"),
        (
            F.col("total")
            + end_token_gain
            + n_tokens * (math.log10(SMOOTHING) - log_total)
        ).alias("base_score"),
    )


def _make_word_finder(frequent_words: pa.Array):
    index = StringIndex(frequent_words)

    def find_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        words = split_on_whitespace(texts)
        positions = index.find(words.distinct)[words.codes]
        return positions, words.offsets, words.distinct.take(words.codes[positions < 0])

    return find_words
