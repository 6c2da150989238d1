"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n \r",
    "x",
    "Ünï ÜNÏ 漢字 😀\x00\x1f end",
    "a  b   c\n\nd ",
    "same text",
    "same text",
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "score",
    "key",
    "size",
    "word",
    "words",
    "tokens",
    "row",
    "part",
    "label",
    "n",
    "family",
    "cell",
    "leaks",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def whitespace_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def generate_words(
    rng: random.Random, num_words: int, vocab_size: int = 2000
) -> list[str]:
    """Generate synthetic words with a Zipf-like frequency distribution."""
    syllables = "ka lo mi ren tas ul vo é zu an".split()
    return [
        "".join(syllables[int(d)] for d in str(int(vocab_size ** rng.random())))
        for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        num_deleted, num_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        words[pos : pos + num_deleted] = [f"new{rng.randrange(10**6)}"] * num_inserted
    return words


def create_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose name collisions. IDs default to 0..n-1."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("other")))
    )


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    rows = df.collect()
    assert len(rows) == len({row[id_col] for row in rows})
    return {row[id_col]: row for row in rows}
