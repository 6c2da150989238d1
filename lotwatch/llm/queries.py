"""Queries that apply each operator to a full table in a corpus directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm import tokenization
from lotwatch.llm.decontamination import with_leaks
from lotwatch.llm.jaccard import JaccardJoin
from lotwatch.llm.licenses import find_licenses, find_phrases
from lotwatch.llm.neighbours import VectorIndex
from lotwatch.llm.pieces import PieceModel
from lotwatch.llm.ppm import ppm_scores
from lotwatch.llm.quality import QualityModel
from lotwatch.llm.sharding import hilbert_shards
from lotwatch.llm.tables import read_table, row_key
from lotwatch.llm.toxicity import ToxicityModel
from lotwatch.llm.unigram import unigram_scores

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in ``fold``. Folds are assigned deterministically by hashing ``doc_id``."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def fit_toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents, holding out fold 0 of 5."""
    labels = (
        read_table(spark, corpus_dir, "labels")
        .filter(~in_fold(0, 5))
        .select("doc_id", F.col("toxic").alias("label"))
    )
    return ToxicityModel.fit(read_table(spark, corpus_dir, "documents"), labels)


def fit_quality_model(spark: SparkSession, corpus_dir: str) -> QualityModel:
    """Fit a quality model on the labelled documents, holding out fold 2 of 4."""
    labels = (
        read_table(spark, corpus_dir, "labels")
        .filter(~in_fold(2, 4))
        .select("doc_id", F.col("quality").alias("label"))
    )
    return QualityModel.fit(read_table(spark, corpus_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether it is in the held-out fold."""
    scored_df = fit_toxicity_model(spark, corpus_dir).score(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    return _select_predictions(scored_df, in_fold(0, 5), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it is in the held-out fold."""
    scored_df = fit_quality_model(spark, corpus_dir).score(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    return _select_predictions(scored_df, in_fold(2, 4), QUALITY_THRESHOLD)


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def tokenized_documents(
    spark: SparkSession, corpus_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the original text."""
    documents = read_table(spark, corpus_dir, "documents")
    model = PieceModel.load(spark, model_path)
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return tokenization.encode(documents, model, verify=True).select(
        "doc_id", "token_ids", n_tokens, "round_trip"
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each text's log10 probability under a PPM model and a unigram model, holding out fold 0 of 10."""
    documents = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    held_out = in_fold(0, 10)
    return (
        documents.select("doc_id", held_out.alias("held_out"), row_key())
        .join(unigram_scores(documents, ~held_out), "row_key")
        .join(ppm_scores(documents, ~held_out), "row_key")
        .drop("row_key")
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item count, and closest item with its word edit distance."""
    documents = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return with_leaks(documents, read_table(spark, corpus_dir, "benchmark")).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        F.get("leaks", 0).item_id.alias("closest_item"),
        F.get("leaks", 0).distance.alias("distance"),
    )


def document_shards(
    spark: SparkSession, corpus_dir: str, num_shards: int = 8
) -> DataFrame:
    """Assign documents to shards along a Hilbert curve over language, source and size.

    Shards are balanced by row count, so ``law`` is "rows". ``grown_shard`` is null because changing the
    number of shards moves every boundary.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    metadata_df = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (F.length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return hilbert_shards(
        metadata_df, ["lang", "source", "size"], num_shards, ["text_crc32", "doc_id"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def license_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's licences by exact phrase (``base_labels``) and by phrase or notice (``labels``).

    ``score`` is the highest template containment; an exact phrase match scores 1 and no match scores 0.
    """
    documents = read_table(spark, corpus_dir, "documents")
    notices = find_licenses(documents).groupBy(F.col("doc_id").alias("matched_id"))
    notices = notices.agg(
        F.collect_set("label").alias("matched"),
        F.max("containment").alias("containment"),
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return (
        find_phrases(documents)
        .join(notices, F.col("doc_id").eqNullSafe(F.col("matched_id")), "left")
        .select(
            "doc_id",
            "n_words",
            F.size("places").cast("long").alias("n_base"),
            F.array_min("places.word").alias("first_word"),
            F.array_max("places.word").alias("last_word"),
            format_labels(F.col("places.label")).alias("base_labels"),
            format_labels(
                F.concat("places.label", F.coalesce("matched", F.array()))
            ).alias("labels"),
            F.when(F.size("places") > 0, 1.0)
            .otherwise(F.zeroifnull("containment"))
            .alias("score"),
        )
    )


def nearest_neighbours(spark: SparkSession, corpus_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 20 == 0), k
    )


def near_duplicate_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with 3-word shingle Jaccard similarity >= 0.9."""
    return JaccardJoin(
        read_table(spark, corpus_dir, "documents"), width=3, percent=90
    ).components()
