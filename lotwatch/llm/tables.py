"""Helpers for reading the corpus and materializing intermediate tables so they survive executor loss."""

from __future__ import annotations

from contextlib import suppress

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.session import configure, new_scratch_path, trim_native_heap

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> SparkSession:
    """Set an Arrow batch size suited to the Python workers' small blocks, unless one is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")
    return configure(spark)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return configure_arrow_batch_size(spark).read.parquet(
        f"{str(corpus_dir).rstrip('/')}/{name}.parquet"
    )


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, sanitized ``text`` and ``extra_cols`` to avoid collisions with an operator's columns."""
    return documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_cols
    )


def row_key() -> Column:
    """Return a join key that distinguishes documents even when their ids are null or duplicated."""
    text_hash = F.hash(sanitize_text()).alias("text_hash")
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_hash).alias(
        "row_key"
    )


def release_memory(spark: SparkSession) -> None:
    """Release unused memory to the OS, since this process and its JVM share one memory limit."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    # Native heap trimming requires Java 17.0.9 or later. Without it, the job just retains more memory.
    with suppress(Py4JError):
        trim_native_heap(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as compressed Parquet to the shared scratch directory and read it back.

    Shuffle files are not needed once the table is written, so Spark is configured to delete them
    immediately. Peak disk usage then depends on the job's largest step rather than the sum of all steps.
    """
    spark = configure_arrow_batch_size(df.sparkSession)
    release_memory(spark)
    path = new_scratch_path(spark, "table")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.option("parquet.block.size", 32 << 20).parquet(
            path, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def task_count(spark: SparkSession, total_work: int = 0, max_per_task: int = 1) -> int:
    """Return the shuffle partition count, increased if tasks would exceed ``max_per_task`` units of work.

    Intended for steps that are expensive relative to their input size, whose partitions Spark must not coalesce.
    """
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        -(-total_work // max_per_task),
    )
