"""A persisted table of each PIN's latest assessment, updated incrementally from annual assessment rolls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.features.assessments import DEDUP_ORDER_COLUMNS, with_assessed_values
from lotwatch.features.columns import PIN
from lotwatch.operators.temporal import latest_per_key
from lotwatch.sources.store import KeyedTable


def open_assessments_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open a new or existing table in ``folder``. It keeps the latest year per PIN, regardless of arrival order."""
    schema = "pin14 string, assessment_year int, land_val double, total_val double"
    return KeyedTable(spark, folder, schema, DEDUP_ORDER_COLUMNS)


def upsert_assessments(table: KeyedTable, assessments: DataFrame) -> None:
    """Upsert a batch of assessed values. Out-of-order and duplicate batches are safe."""
    valid_assessments = with_assessed_values(assessments).filter(
        F.col("assessment_year").isNotNull()
    )
    table.upsert(latest_per_key(valid_assessments, PIN, DEDUP_ORDER_COLUMNS))
