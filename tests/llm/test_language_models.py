from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotwatch.llm import queries
from lotwatch.llm.counting import partial_sums
from lotwatch.llm.ppm import ppm_scores
from lotwatch.llm.unigram import unigram_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    create_documents_df,
    generate_words,
    whitespace_tokenize,
)


class ReferencePpm:
    """Byte-by-byte reference implementation of prediction by partial matching (PPM)."""

    def __init__(self, texts, order):
        self.order = order
        self.trie = defaultdict(Counter)
        for text in texts:
            for contexts, byte in self._steps(text):
                for context in contexts:
                    self.trie[context][byte] += 1
                    if self.trie[context][byte] > 1:
                        break

    def _steps(self, text):
        data = b"\xff" * self.order + ascii_lower(text).encode() + b"\xff"
        for pos in range(self.order, len(data)):
            yield [
                data[pos - length : pos] for length in range(self.order, -1, -1)
            ], data[pos]

    def score(self, text):
        return sum(math.log10(self._probability(*step)) for step in self._steps(text))

    def _probability(self, contexts, byte):
        prob, excluded = 1.0, set()
        for context in contexts:
            counts = {
                symbol: n
                for symbol, n in self.trie.get(context, {}).items()
                if symbol not in excluded
            }
            if counts:
                prob *= counts.get(byte, len(counts)) / (
                    sum(counts.values()) + len(counts)
                )
                if byte in counts:
                    return prob
                excluded |= set(counts)
        return prob / (256 - len(excluded))


@pytest.mark.parametrize("order, broadcast", [(0, 0), (3, 200)])
def test_ppm_scores_match_reference_implementation(spark, order, broadcast):
    rng = random.Random(order)
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 20_000,
        *(" ".join(generate_words(rng, 40)).title() for _ in range(60)),
    ]
    reference = ReferencePpm(texts[::2], order)
    rows = ppm_scores(
        create_documents_df(spark, texts), F.col("doc_id") % 2 == 0, order, broadcast
    ).collect()
    assert {r.row_key.doc_id: r.score for r in rows} == pytest.approx(
        dict(enumerate(map(reference.score, texts)))
    )


def test_query_matches_brute_force(spark, data_dir, tmp_path):
    sample_texts = [
        row.text
        for row in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()
    ]
    texts = [*EDGE_CASE_TEXTS, *sample_texts, "y" * 3000, "y" * 3000]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in range(len(texts))
    ]
    train_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]
    counts = Counter(
        token for text in train_texts for token in [*whitespace_tokenize(text), None]
    )
    reference = ReferencePpm(train_texts, 5)
    total_tokens = counts.total()

    actual = collect_by_id(queries.language_model_scores(spark, tmp_path))
    for doc_id, text in enumerate(texts):
        row, token_counts = actual[doc_id], [
            counts[token] for token in [*whitespace_tokenize(text), None]
        ]
        assert row[1:5] == (
            held_out[doc_id],
            len(token_counts),
            sum(n > 0 for n in token_counts),
            total_tokens,
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((n + 0.1) / (total_tokens + 0.1 * (len(counts) + 1)))
                for n in token_counts
            )
        )
        assert row.score == pytest.approx(reference.score(text))


def test_duplicate_rows_are_counted_twice_but_scored_once(spark):
    rows = unigram_scores(
        create_documents_df(spark, ["a b", "a b", "a", "c"], [1, 1, 1, None]),
        F.lit(True),
        0,
    ).collect()
    assert sorted((row.n_tokens, row.n_known, row.train_tokens) for row in rows) == [
        (2, 2, 10),
        (2, 2, 10),
        (3, 3, 10),
    ]
    assert min(row.base_score for row in rows) == pytest.approx(
        math.log10(3.1 * 2.1 * 4.1 / 10.5**3)
    )


def test_empty_training_set_yields_eight_bits_per_byte(spark):
    docs_df = create_documents_df(spark, [None, "word " * 300_000])
    always_false = F.lit(False)
    assert [
        row.bits_per_byte for row in ppm_scores(docs_df, always_false, 1).collect()
    ] == pytest.approx([8, 8])
    assert {
        (row.n_known, row.base_score)
        for row in unigram_scores(docs_df, always_false).collect()
    } == {(0, 0)}
    empty_df = create_documents_df(spark, [])
    assert (
        ppm_scores(empty_df, ~always_false, 1).count()
        == unigram_scores(empty_df, ~always_false).count()
        == 0
    )


def test_partial_sums_preserve_totals_when_max_rows_is_exceeded():
    tables = [
        pa.table({"key": list(range(start, start + 30)), "n": [1] * 30})
        for start in range(0, 200, 7)
    ]
    sums = Counter()
    for batch in partial_sums(tables, max_rows=50):
        sums.update(dict(zip(batch["key"].to_pylist(), batch["n"].to_pylist())))
    assert sums == Counter(key for table in tables for key in table["key"].to_pylist())
