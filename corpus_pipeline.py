"""Corpus preprocessing pipeline: toxicity and quality filtering, deduplication, decontamination and tokenization.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory containing
the labelled documents and the benchmark. Every stage except the last preserves its input schema.
Null text is treated as empty; see each operator's docstring for other edge cases.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm import queries, tokenization
from lotwatch.llm.decontamination import with_leaks
from lotwatch.llm.jaccard import drop_near_duplicates
from lotwatch.llm.pieces import PieceModel
from lotwatch.llm.tables import read_table, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a predicted toxicity probability below 0.5."""
    score_col = _unique_column_name()
    return (
        queries.fit_toxicity_model(spark, sf_dir)
        .score(docs, score_col)
        .filter(F.col(score_col) < queries.TOXICITY_THRESHOLD)
        .drop(score_col)
    )


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose predicted probability of being high quality is at least 0.7."""
    score_col = _unique_column_name()
    return (
        queries.fit_quality_model(spark, sf_dir)
        .score(docs, score_col)
        .filter(F.col(score_col) >= queries.QUALITY_THRESHOLD)
        .drop(score_col)
    )


def drop_repeated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item, including fuzzy matches with up to 20% of its words changed."""
    leaks_col = _unique_column_name()
    return (
        with_leaks(docs, read_table(spark, sf_dir, "benchmark"), leaks_col)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents with SentencePiece and return ``doc_id``, ``token_ids`` and ``n_tokens``."""
    encoded = tokenization.encode(docs, PieceModel.load(spark))
    return encoded.select(
        "doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_repeated),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _unique_column_name() -> str:
    return f"verdict_{uuid.uuid4().hex}"
