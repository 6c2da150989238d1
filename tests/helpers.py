"""Helpers for building small source tables and comparing results. All records are synthetic."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lotwatch.features import codes
from lotwatch.model.ensemble import Ensemble
from lotwatch.model.growth import BoostSettings
from lotwatch.plans import sql
from lotwatch.sources.schemas import SCHEMAS

ALTERATION = "PERMIT - ALTERATION"

# For invariants that hold for any hyperparameters. Using these also verifies that a query forwards its settings.
FEW_TREES = BoostSettings(n_estimators=40, learning_rate=0.1)


def point(x: float | None, y: float | None) -> dict:
    return {"x": None if x is None else float(x), "y": None if y is None else float(y)}


def ring(*vertices: tuple[float, float]) -> list[dict]:
    return [point(*vertex) for vertex in (*vertices, vertices[0])]


def rectangle(west: float, south: float, east: float, north: float) -> list[dict]:
    return ring((west, south), (east, south), (east, north), (west, north))


def lot_shape(lot_number: int) -> list:
    """Return the geometry of the n-th lot in a row of lots 50 ft wide and 50 ft apart."""
    return [[rectangle(100 * lot_number, 0, 100 * lot_number + 50, 100)]]


def point_on_lot(lot_number: int) -> dict:
    return point(100 * lot_number + 25, 50)


def parcel(lot_number: int, **overrides) -> dict:
    """Build a record for cohort parcel ``P<n>`` at ``<n> MAIN ST`` on the n-th lot."""
    row = {
        "pin14": f"P{lot_number}",
        "address": f"{lot_number} MAIN ST",
        "geom_2025": lot_shape(lot_number),
    }
    return row | {"city": "TARNWICK", "property_class": "2-01"} | overrides


def permit(
    permit_number: str | None,
    day: str | None = "2020-06-01",
    kind: str | None = ALTERATION,
    **overrides,
) -> dict:
    column_aliases = {
        "cost": "_estimated_cost",
        "at": "geom_3435",
        "pins": "pins_jsonb",
    }
    row = {
        "permit_": permit_number,
        "_permit_type": kind,
        "issue_date": day and date.fromisoformat(day),
    }
    return row | {
        column_aliases.get(name, name): value for name, value in overrides.items()
    }


def demolition(permit_number: str | None, day: str = "2025-06-01", **overrides) -> dict:
    return permit(permit_number, day, codes.DEMOLITION, **overrides)


def arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the source table's schema, filling missing columns with nulls."""
    assert all(set(row) <= set(SCHEMAS[table_name].names) for row in rows)
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def table(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows), SCHEMAS[table_name])


def write_sources(source_dir: Path, **tables: Sequence[dict]) -> str:
    """Write every source table as Parquet and return the directory. Omitted tables are written empty."""
    source_dir.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            arrow_table(table_name, tables.pop(table_name, [])),
            source_dir / f"{table_name}.parquet",
        )
    assert not tables
    return str(source_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return _sort_rows(map(tuple, df.select(*columns or df.columns).collect()))


class TaskRows(NamedTuple):
    read: int
    shuffled: int
    result_bytes: int


@contextmanager
def tasks_of(spark: SparkSession) -> Iterator[list[TaskRows]]:
    """Yield a list that is filled on exit with input, shuffle write and result metrics for the block's tasks."""
    sc = spark.sparkContext._jsc.sc()
    task_metrics = []

    def get_latest_stage_id() -> int:
        sc.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = sc.statusStore().stageList(None, False, False, no_quantiles, None)
        return -1 if stages.isEmpty() else stages.head().stageId()

    first_stage_id = get_latest_stage_id() + 1
    yield task_metrics
    for stage_id in range(first_stage_id, get_latest_stage_id() + 1):
        stage_tasks = sc.statusStore().taskList(stage_id, 0, 10_000)
        for metrics in (
            stage_tasks.apply(i).taskMetrics().get() for i in range(stage_tasks.size())
        ):
            rows_read = metrics.inputMetrics().recordsRead()
            rows_shuffled = metrics.shuffleWriteMetrics().recordsWritten()
            task_metrics.append(
                TaskRows(rows_read, rows_shuffled, metrics.resultSize())
            )


def run_sql(source_dir: Path | str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the source tables and return its column names and rows."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            path = Path(source_dir, f"{table_name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        result = conn.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, source_dir: Path | str, query_name: str) -> None:
    columns, expected = run_sql(source_dir, sql.build_statement(query_name))
    assert df.columns == columns
    assert_same_rows(collect_sorted_rows(df), expected)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    mismatches = [(a, e) for a, e in zip(actual, expected) if not _is_close(a, e)]
    assert mismatches[:3] == []
    assert len(actual) == len(expected)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by the non-float, non-list columns first, so rounding error does not affect the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            None if isinstance(value, float | list) else value for value in row
        ]
        return [(value is None, value) for value in exact_values], [
            (value is None, value) for value in row
        ]

    return sorted(rows, key=sort_key)


def _is_close(a, b) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def tree_bytes(ensembles: list[Ensemble]) -> int:
    return sum(
        ensemble.feature.nbytes + ensemble.threshold.nbytes + ensemble.value.nbytes
        for ensemble in ensembles
    )
