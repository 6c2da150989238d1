"""Shared classifier utilities: bounded training samples, minibatching and distributed scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.llm.arrays import lengths_to_offsets
from lotwatch.llm.tables import release_memory, select_texts, sanitize_text
from lotwatch.llm.text import text_blocks

# Model parameters by name. A plain dict, so it can be broadcast and saved without conversion.
Weights = dict[str, np.ndarray]


def training_sample(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for a pseudo-random sample of untruncated labelled documents.

    ``labels`` has ``doc_id`` and ``label``; values other than 0 and 1 are ignored. Texts are
    deduplicated and given their majority label (1 on a tie), so duplicates cannot dominate
    the sample. The sample is deterministic regardless of input partitioning.
    """
    texts_df = select_texts(documents).withColumn("draw", F.xxhash64("text"))
    sampled = (
        texts_df.select("doc_id", "draw", F.octet_length("text").alias("size"))
        .join(
            labels.select("doc_id", F.col("label").cast("int")).where(
                "label IN (0, 1)"
            ),
            "doc_id",
        )
        .groupBy("draw", "size")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.round(F.avg("label")).cast("int").alias("label"),
        )
        .where(F.col("size") <= max_bytes)
        .orderBy("draw")
        .limit(max_documents)
        .toArrow()
    )
    within_limit = sampled.filter(
        pa.array(np.cumsum(sampled["size"].to_numpy(), dtype=np.int64) <= max_bytes)
    )
    sample_df = documents.sparkSession.createDataFrame(
        within_limit.select(["doc_id", "draw", "label"])
    )
    return (
        texts_df.join(F.broadcast(sample_df), ["doc_id", "draw"])
        .select("doc_id", "text", "label")
        .distinct()
    )


def collect_examples(examples: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect a bounded sample as flattened ``features``, row offsets and labels, ordered by ``doc_id``.

    Rows are copied directly to their sorted positions, so at most two copies of the sample are in memory.
    """
    release_memory(examples.sparkSession)
    table = examples.toArrow()
    order = np.argsort(table["doc_id"].to_numpy(), kind="stable")
    offsets = lengths_to_offsets(
        pc.list_value_length(table["features"]).to_numpy()[order]
    )
    values = np.empty(offsets[-1], table["features"].type.value_type.to_pandas_dtype())
    for start, row in zip(offsets[np.argsort(order)], table["features"]):
        values[start : start + len(row)] = row.values.to_numpy()
    return values, offsets, table["label"].to_numpy()[order]


def minibatches(
    num_rows: int, size: int, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield ``steps`` batches of row indices, reshuffling the ``num_rows`` rows for each epoch."""
    remaining = np.empty(0, np.int64)
    for _ in range(steps if num_rows else 0):
        if len(remaining) < min(size, num_rows):
            remaining = rng.permutation(num_rows)
        yield remaining[:size]
        remaining = remaining[size:]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def with_scores(
    documents: DataFrame,
    output_col: str,
    weights: Weights,
    score_fn: Callable[[Weights, pa.Array], np.ndarray],
) -> DataFrame:
    """Set ``output_col`` to ``score_fn(weights, texts)`` in one pass without a shuffle. Null text is scored as empty."""
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(weights)

    def score_texts(texts: pa.Array) -> pa.Array:
        blocks = text_blocks([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [
                    np.empty(0),
                    *(
                        score_fn(broadcast_weights.value, block["text"])
                        for block in blocks
                    ),
                ]
            )
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it twice when filtering on its result.
    score_udf = F.arrow_udf(score_texts, "double").asNondeterministic()
    return documents.withColumn(output_col, score_udf(sanitize_text()))
