"""Path utilities for any Hadoop-compatible file system. This module has no delete operations."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from contextlib import closing
from datetime import UTC, datetime

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_direct_child(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is directly under ``folder``, comparing fully qualified paths."""
    return _resolve(spark, path)[1].getParent().equals(_resolve(spark, folder)[1])


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(
    spark: SparkSession, path: str, text: str, appended_files: Sequence[str] = ()
) -> None:
    """Write ``text`` followed by the contents of ``appended_files``, creating the parent folder if needed.

    The output is written to a hidden temporary file and then renamed, so readers never see a partial file.
    """
    fs, hadoop_path = _resolve(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}")
    with closing(fs.create(temp_path)) as output_stream:
        output_stream.write(text.encode())
        for source_fs, source_path in (
            _resolve(spark, file) for file in appended_files
        ):
            with closing(source_fs.open(source_path)) as input_stream:
                input_stream.transferTo(output_stream)
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(temp_path, hadoop_path, rename_options)


def replace_current(
    spark: SparkSession, folder: str, write: Callable[[str], None]
) -> str:
    """Call ``write`` on a staging path, promote that to the ``current`` subfolder, and return the final path.

    The previous version moves to ``_superseded``, which Spark readers ignore. Its retention is
    left to the storage owner. A failed write leaves the current data unchanged.
    """
    version = f"{datetime.now(UTC):%Y%m%d_%H%M%S}-{uuid.uuid4().hex[:8]}"
    current_path = f"{folder}/current"
    staging_path = f"{folder}/_drafts/{version}"
    write(staging_path)
    if exists(spark, current_path):
        _move(spark, current_path, f"{folder}/_superseded/{version}")
    _move(spark, staging_path, current_path)
    return current_path


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _resolve(spark, target)
    if not (
        fs.mkdirs(target_path.getParent())
        and fs.rename(_resolve(spark, source)[1], target_path)
    ):
        raise OSError(f"Could not move {source} to {target}.")


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)
