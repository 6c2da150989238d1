"""Spark session configuration, shared scratch storage and lineage truncation."""

from __future__ import annotations

import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lotwatch.sources import paths

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 16
MEMORY_TRIM_INTERVAL_SECONDS = 3

# Joins on address, permit number or grid cell rely on adaptive query execution to split skewed
# partitions, even when that adds a shuffle before the next aggregation.
SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# These only take effect at session startup. A run writes dozens of checkpoints, compiles several
# hundred generated classes, many of them more than once, and builds thousands of column expressions.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_intermediate_tables: ContextVar[list[str]] = ContextVar("passing_tables")


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one with ``settings`` overriding the library defaults."""
    builder = SparkSession.builder.appName("lotwatch").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure(SparkSession.getActiveSession() or builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the skew join settings that the library relies on, without overriding any set by the caller."""
    for name, value in SKEW_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's automatic broadcast join threshold in bytes, or a negative value if disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, which all executors can access.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir and paths.is_direct_child(spark, current_dir, configured_dir)
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lotwatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder.

    Downstream steps read the same rows in the same partitions, even after executor loss.
    """
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def as_table(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``df`` as a Parquet table and read it back, optionally in another session.

    Spark then knows the actual size before it plans a join, and can broadcast a small table
    without first shuffling the other side.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "table")
    _intermediate_tables.get([]).append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the intermediate tables that ``as_table`` created within the block."""
    created_paths: list[str] = []
    token = _intermediate_tables.set(created_paths)
    try:
        yield
    finally:
        _intermediate_tables.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, created_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Ensure a materialized table has at least one partition per core before expensive per-row work.

    Spark sizes partitions by bytes, so a small table would otherwise be processed by very few tasks.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores)


def run_concurrently(
    spark: SparkSession,
    steps: Sequence[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Submit the Spark jobs of independent steps concurrently and return the results in order.

    Memory freed by the threads is retained by this process and its JVM, which share one memory limit,
    so the calling thread periodically releases it to the OS while it waits.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        while wait(futures, MEMORY_TRIM_INTERVAL_SECONDS).not_done:
            pa.system_memory_pool().release_unused()
            with suppress(Py4JError):
                trim_native_heap(spark)
        return [future.result() for future in futures]


def trim_native_heap(spark: SparkSession) -> str:
    """Release native memory freed by the driver JVM's JIT compilers, and return the diagnostic output."""
    jvm = spark._jvm
    arguments = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    # Py4J cannot access the server's implementation class, so look up the method on its public interface.
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    return next(method for method in methods if method.getName() == "invoke").invoke(
        mbean_server, arguments
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's code along with the tasks that use it, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
