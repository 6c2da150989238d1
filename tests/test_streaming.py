"""Check that streaming results match batch results regardless of arrival order or job restarts."""

from __future__ import annotations

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lotwatch.features import codes
from lotwatch.plans import streams
from lotwatch.session import get_shared_folder
from lotwatch.sources import paths
from lotwatch.sources.tables import SourceFolder
from lotwatch.streaming.assessments import open_assessments_table, upsert_assessments
from tests.helpers import (
    arrow_table,
    assert_matches_sql,
    demolition,
    lot_shape,
    point_on_lot,
    parcel,
    permit,
    collect_sorted_rows,
    write_sources,
)
from tests.messy_town import generate_dirty_sources

STREAMED_TABLES = {
    "stream_violation_features": "violations",
    "stream_latest_sale": "property_sales",
    "stream_demolition_labels": "permits",
    "stream_renovation_features": "permits",
    "stream_nearby_permit_counts": "permits",
}


class FileStreamHarness:
    """Run a streaming query over a source directory, appending one file at a time to the streamed table."""

    def __init__(
        self, spark, source_dir: Path, query_name: str, **static_tables: list[dict]
    ):
        self.spark = spark
        self.folder = source_dir
        self.query = query_name
        self.table = STREAMED_TABLES[query_name]
        for table_name, rows in static_tables.items():
            pq.write_table(
                arrow_table(table_name, rows), source_dir / f"{table_name}.parquet"
            )
        self.inbox = source_dir / f"{self.table}.parquet"
        self.inbox.mkdir()

    def deliver(self, rows: list[dict]):
        """Write the rows to a new input file and run the query until all available data is processed."""
        pq.write_table(
            arrow_table(self.table, rows),
            self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet",
        )
        return getattr(streams, self.query)(
            self.spark, str(self.folder), output=str(self.folder / "job")
        )


def test_label_is_removed_when_its_only_link_is_retracted(spark, tmp_path):
    shapes = [{"pin14": "P0", "geom": lot_shape(0)}]
    harness = FileStreamHarness(
        spark,
        tmp_path,
        "stream_demolition_labels",
        parcels=[parcel(0), parcel(1)],
        parcel_shapes=shapes,
    )
    assert collect_sorted_rows(
        harness.deliver([demolition("A", "2024-01-01", at=point_on_lot(0))])
    ) == [("P0", date(2024, 1, 1), 1)]
    assert collect_sorted_rows(
        harness.deliver([demolition("A", "2025-01-01", address="1 Main St")])
    ) == [("P1", date(2025, 1, 1), 1)]


def test_permit_matching_multiple_shapes_counts_once_per_pin(spark, tmp_path):
    pin_shapes = [
        ("P0", lot_shape(0)),
        ("P0", lot_shape(0) + lot_shape(1)),
        ("P1", lot_shape(0)),
        ("P1", lot_shape(0)),
    ]
    shapes = [{"pin14": pin, "geom": shape} for pin, shape in pin_shapes]
    harness = FileStreamHarness(
        spark, tmp_path, "stream_demolition_labels", parcels=[], parcel_shapes=shapes
    )
    labels_df = harness.deliver(
        [demolition("A", at=point_on_lot(0)), demolition("B", at=point_on_lot(1))]
    )
    assert collect_sorted_rows(labels_df, "pin14", "permit_count") == [
        ("P0", 2),
        ("P1", 1),
    ]


def test_retracted_renovation_is_removed_from_date_and_cost_aggregates(spark, tmp_path):
    harness = FileStreamHarness(
        spark, tmp_path, "stream_renovation_features", parcels=[parcel(0)]
    )
    address_permit = permit("firm", "2019-12-31", address="0 MAIN ST", cost=5.0)
    location_permit = permit("A", "2022-12-31", at=point_on_lot(0), cost=70.0)
    assert collect_sorted_rows(harness.deliver([address_permit, location_permit])) == [
        ("P0", date(2022, 12, 31), 1.0, 75.0)
    ]
    entries_before = set(paths.list_names(spark, get_shared_folder(spark)))
    assert collect_sorted_rows(
        harness.deliver([address_permit, permit("A", pins="[]")])
    ) == [("P0", date(2019, 12, 31), 4.0, 5.0)]
    assert not [
        name
        for name in set(paths.list_names(spark, get_shared_folder(spark)))
        - entries_before
        if name.startswith("table")
    ]


def test_new_point_on_existing_permit_increments_only_newly_matched_parcels(
    spark, tmp_path
):
    harness = FileStreamHarness(
        spark, tmp_path, "stream_nearby_permit_counts", parcels=[parcel(0), parcel(30)]
    )
    original, relocated = (
        permit("A", "2023-01-01", codes.NEW_CONSTRUCTION, at=point_on_lot(lot_number))
        for lot_number in (0, 15)
    )
    assert collect_sorted_rows(harness.deliver([original])) == [("P0", 0, 1)]
    assert collect_sorted_rows(harness.deliver([original, relocated])) == [
        ("P0", 0, 1),
        ("P30", 0, 1),
    ]


def test_assessment_upserts_are_order_independent_and_idempotent(spark, tmp_path):
    source_dir = write_sources(tmp_path / "sources", **generate_dirty_sources(seed=2))
    assessments_df = SourceFolder(spark, source_dir)["assessed_values"]
    for year in (2024, 2017, None, 2023, 2024, 2018, 2017):
        table = open_assessments_table(spark, str(tmp_path / "current"))
        upsert_assessments(
            table, assessments_df.filter(assessments_df.year.eqNullSafe(year))
        )
        if year == 2023:
            table.compact()
    assert_matches_sql(table.read(), source_dir, "assessment_yearly_merge")
