"""Checksums for verifying the content of formatted conversations, computed from the tokenized output alone."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lotwatch.llm.chat import ChatFormatter

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_COLUMNS = ("turns_sha256", "loss_sha256")


def conversation_digests(formatter: ChatFormatter, formatted: DataFrame) -> DataFrame:
    """Return ``n_turns``, ``turns_sha256``, ``loss_chars``, ``loss_sha256`` and ``formatted_chars`` per conversation.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed. ``loss_sha256`` covers
    all text selected by the loss mask. Unsplit conversations are hashed before the shuffle. SHA-256 is
    sequential, so the parts of a split conversation are hashed incrementally, in order.
    """

    def hash_if_whole(text: Column) -> Column:
        return F.when(F.col("whole"), F.sha2(text, 256)).otherwise(text)

    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    parts = formatter.read_back(formatted).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        hash_if_whole(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        hash_if_whole(F.col("loss_text")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "part",
        "whole",
    )
    schema = parts.drop("part", "whole").schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def finalize_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        conversations = (
            _combine_parts(group) for _, group in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(conversations, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(finalize_digests, schema)
    )


def _combine_parts(parts: Iterator[dict]) -> dict:
    counts, digests = dict.fromkeys(_COUNT_COLUMNS, 0), {
        name: hashlib.sha256() for name in _DIGEST_COLUMNS
    }
    for part in parts:
        if part["whole"]:
            return part
        counts = {name: count + part[name] for name, count in counts.items()}
        for name, digest in digests.items():
            digest.update(part[name].encode())
    return (
        part | counts | {name: digest.hexdigest() for name, digest in digests.items()}
    )
