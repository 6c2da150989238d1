"""Read and validate source tables using their declared schemas."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotwatch.session import configure
from lotwatch.sources import paths
from lotwatch.sources.schemas import SCHEMAS

# Source tables by name. A plain dict of DataFrames also works.
Sources = Mapping[str, DataFrame]

# Writers differ on whether timestamps have a time zone. Accept both types, as the values are only null-checked.
_READABLE_AS = {"timestamp": "timestamp_ntz"}


class SourceError(ValueError):
    """A source table is missing or does not match its declared schema."""


class SourceFolder(Mapping[str, DataFrame]):
    """A folder with one Parquet file or directory, ``<name>.parquet``, per source table.

    Tables are loaded and validated on first access, so a job requires only the tables that
    it reads.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}
        self._opening = {name: Lock() for name in SCHEMAS}

    def __getitem__(self, name: str) -> DataFrame:
        with self._opening[name]:
            if name not in self._opened:
                self._opened[name] = self._open(name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Return a streaming DataFrame over the table's existing and newly arriving files."""
        path = self._existing_path(name)
        if paths.list_names(self.spark, path):
            validate_schema(name, self.spark.read.parquet(path).schema)
        reader = self.spark.readStream.schema(SCHEMAS[name])
        # The file stream source accepts a single file only if its path is a glob pattern.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)

    def _existing_path(self, name: str) -> str:
        path = f"{self.folder}/{name}.parquet"
        if not paths.exists(self.spark, path):
            raise SourceError(f"Table {name} is missing: nothing at {path}.")
        return path

    def _open(self, name: str) -> DataFrame:
        path = self._existing_path(name)
        # Validate first: reading with an explicit schema silently fills missing columns with nulls.
        validate_schema(name, self.spark.read.parquet(path).schema)
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)


def validate_schema(name: str, actual_schema: StructType) -> None:
    """Raise ``SourceError`` if a declared column is missing or has the wrong type. Extra columns are ignored."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in SCHEMAS[name]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif expected_type not in (
            actual_types[field.name],
            _READABLE_AS.get(actual_types[field.name]),
        ):
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SourceError(f"Table {name} does not fit its schema: {'; '.join(errors)}.")
