"""Tests for reading, auditing, exporting and storing tables."""

from __future__ import annotations

import csv
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lotwatch.features import codes
from lotwatch.plans import audits, extracts
from lotwatch.sources.schemas import SCHEMAS
from lotwatch.sources.tables import SourceError, SourceFolder
from tests.helpers import demolition, parcel, permit, collect_sorted_rows, write_sources
from tests.messy_town import generate_dirty_sources

# Synthetic edge-case strings.
TEXTS = [
    "007",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\",
    '\\"',
    "#x",
    "Öl",
    "x" * 50_000,
]
TEXTS += ["two\nlines", "cr\r\nlf", "cr\r"]


@pytest.mark.parametrize(
    "columns, complaint",
    [
        (None, "tax_sales is missing"),
        ({"pin14": ["1"]}, "column status is missing"),
        ({"pin14": [1], "status": ["Sold"]}, "column pin14 is bigint, not string"),
    ],
)
def test_missing_table_or_schema_mismatch_raises_source_error(
    spark, tmp_path, columns, complaint
):
    if columns:
        pq.write_table(pa.table(columns), tmp_path / "tax_sales.parquet")
    sources = SourceFolder(spark, str(tmp_path))
    for read in (sources.get, sources.stream):
        with pytest.raises(SourceError, match=complaint):
            read("tax_sales")


def test_directory_with_extra_columns_and_zoned_timestamps_is_read_with_declared_schema(
    spark, town, tmp_path
):
    parcels_df = SourceFolder(spark, town)["parcels"]
    modified_df = parcels_df.withColumns(
        {
            "deleted_at": parcels_df.deleted_at.cast("timestamp"),
            "extra": parcels_df.city,
        }
    )
    modified_df.repartition(3).write.parquet(str(tmp_path / "parcels.parquet"))
    reloaded_df = SourceFolder(spark, str(tmp_path))["parcels"]
    assert reloaded_df.schema == SCHEMAS["parcels"]
    assert collect_sorted_rows(
        reloaded_df, "pin14", "deleted_at"
    ) == collect_sorted_rows(parcels_df, "pin14", "deleted_at")


@pytest.mark.parametrize("pin", ["P0", None])
def test_audit_rejects_duplicate_or_null_parcel_keys(spark, tmp_path, pin):
    with pytest.raises(SourceError, match="filled and unique"):
        audits.source_load_audit(
            spark, write_sources(tmp_path, parcels=[parcel(0), parcel(1, pin14=pin)])
        )


def test_audit_counts_nulls_and_blanks(spark, tmp_path):
    sources = generate_dirty_sources() | {"tax_sales": []}
    expected = []
    for table_name, schema in SCHEMAS.items():
        for column in schema.names:
            values = [row.get(column) for row in sources[table_name]]
            null_count = sum(
                value is None or (isinstance(value, float) and value != value)
                for value in values
            )
            blank_count = sum(
                value == [] or (isinstance(value, str) and not value.strip(" "))
                for value in values
            )
            expected.append((table_name, column, len(values), null_count, blank_count))
    assert collect_sorted_rows(
        audits.source_load_audit(spark, write_sources(tmp_path, **sources))
    ) == sorted(expected)


def test_permit_extract_is_partitioned_by_window_and_year_and_overwritten_on_rerun(
    spark, tmp_path
):
    permits = [
        *[demolition("copied", "2024-01-01")] * 2,
        demolition(None, "2023-12-31"),
        permit("built", "2022-01-01", codes.NEW_CONSTRUCTION),
        demolition("too early", "2021-12-31"),
        permit("too late", "2024-01-01"),
        permit("untyped", kind=None),
        permit("undated", None),
    ]
    source_dir = write_sources(tmp_path / "sources", permits=permits)
    output_dir = str(tmp_path / "windows")
    for _ in range(2):
        summary_df = extracts.permit_window_extract(
            spark, source_dir, output=output_dir
        )
        assert collect_sorted_rows(
            summary_df, "window_name", "issue_year", "row_count", "permit_count"
        ) == [
            ("nearby_construction", 2022, 1, 1),
            ("nearby_demolition", 2023, 1, 0),
            ("outcome", 2024, 2, 1),
            ("renovation", 2022, 1, 1),
        ]
    partition_df = spark.read.parquet(
        f"{output_dir}/current/window_name=outcome/issue_year=2024"
    )
    assert partition_df.columns == SCHEMAS["permits"].names

    extracts.permit_window_extract(
        spark, write_sources(tmp_path / "fewer", permits=permits[:1]), output=output_dir
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/current"), "permit_", "window_name"
    ) == [("copied", "outcome")]
    assert (
        spark.read.option("recursiveFileLookup", True).parquet(output_dir).count() == 1
    )
