"""Tests for feature engineering rules, using datasets small enough to verify by hand."""

from __future__ import annotations

import math
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from lotwatch.features import codes
from lotwatch.features.columns import FEATURE_TABLE_COLUMNS, LABEL, PIN
from lotwatch.features.table import build_feature_table
from lotwatch.plans import linking, parcels, sql
from lotwatch.sources.tables import SourceFolder
from lotwatch.study import DateRange, Study
from tests.helpers import (
    demolition,
    lot_shape,
    point_on_lot,
    parcel,
    permit,
    point,
    collect_sorted_rows,
    write_sources,
)

PARCELS = [parcel(number) for number in range(8)]
PARCEL_SHAPES = [
    {"pin14": f"P{number}", "geom": lot_shape(number)} for number in range(8)
]


def test_labels_fall_back_to_spatial_join_only_for_unmatched_permits(spark, tmp_path):
    permits = [
        demolition(
            "both", address="0 main st", pins='["P1", "unknown"]', at=point_on_lot(2)
        ),
        demolition("empty list", pins="[]", at=point_on_lot(3)),
        demolition("amended", at=point_on_lot(4)),
        demolition("amended", address="0 MAIN ST"),
        demolition("claimed too early", at=point_on_lot(5)),
        demolition("claimed too early", "2023-12-31", pins="[]"),
        demolition(None, address="0 MAIN ST", at=point_on_lot(6)),
        demolition("just off the lot", at=point(751, 50)),
    ]
    source_dir = write_sources(
        tmp_path, parcels=PARCELS, parcel_shapes=PARCEL_SHAPES, permits=permits
    )
    assert collect_sorted_rows(linking.demolition_labels(spark, source_dir), PIN) == [
        ("P0",),
        ("P1",),
        ("P5",),
        ("P6",),
        ("unknown",),
    ]


def test_permit_cost_is_deduplicated_per_parcel_across_match_tiers(spark, tmp_path):
    permits = [
        *[permit("resent", address="0 MAIN ST", pins='["P0", "P0", "P1"]', cost=100.0)]
        * 2,
        permit(None, address="0 MAIN ST", pins='["P0"]', at=point_on_lot(0), cost=20.0),
        permit("refund", "2023-12-31", address="1 MAIN ST", cost=-1.0),
        permit("old", "2017-12-31", at=point(260, 50), cost=999.0),
        permit("too far", at=point(360.25, 50), cost=999.0),
        permit("future", "2024-01-01", address="4 MAIN ST", cost=999.0),
        permit("untyped", kind=None, address="4 MAIN ST", cost=999.0),
    ]
    assert collect_sorted_rows(
        linking.renovation_features(
            spark, write_sources(tmp_path, parcels=PARCELS, permits=permits)
        )
    ) == [
        ("P0", date(2020, 6, 1), 3.6, 120.0),
        ("P1", date(2023, 12, 31), 0.0, 99.0),
        ("P2", date(2017, 12, 31), 6.0, 0.0),
    ]


def test_rebuild_requires_construction_on_or_after_demolition_date(spark, tmp_path):
    def make_construction_permit(
        permit_number: str, issue_date: str, **overrides
    ) -> dict:
        return permit(permit_number, issue_date, codes.NEW_CONSTRUCTION, **overrides)

    permits = [
        demolition("down", "2020-01-10", pins='["P0", "P1", "P2"]'),
        make_construction_permit("before", "2020-01-09", address="0 MAIN ST"),
        make_construction_permit("same day", "2020-01-10", address="1 MAIN ST"),
        make_construction_permit("amended", "2019-01-01"),
        make_construction_permit("amended", "2020-01-15"),
        permit("amended", None, address="2 MAIN ST"),
    ]
    rebuilds_df = linking.teardown_rebuilds(
        spark, write_sources(tmp_path, parcels=PARCELS, permits=permits)
    )
    assert collect_sorted_rows(rebuilds_df, PIN, "days_to_rebuild") == [
        ("P0", None),
        ("P1", 0),
        ("P2", 5),
    ]


def test_snapshot_uses_latest_assessment_row_with_per_column_stage_fallback(
    spark, tmp_path
):
    assessments = [
        {"pin": "P0", "year": 2021, "board_land": 1.0, "board_tot": 2.0},
        {"pin": "P0", "year": 2023},
        {"pin": "P0", "year": 2024, "board_land": 1.0, "board_tot": 2.0},
        {
            "pin": "P1",
            "year": 2023,
            "board_land": 60.0,
            "mailed_land": 1.0,
            "board_tot": math.nan,
            "mailed_tot": 40.0,
        },
        {
            "pin": "P2",
            "year": 2023,
            "board_land": 5.0,
            "board_tot": 0.0,
            "mailed_tot": 9.0,
        },
    ]
    source_dir = write_sources(tmp_path, parcels=PARCELS, assessed_values=assessments)
    assert collect_sorted_rows(parcels.assessment_snapshot(spark, source_dir)) == [
        ("P0", 2023, None, None, None, None),
        ("P1", 2023, 60.0, 40.0, -20.0, 1.5),
        ("P2", 2023, 5.0, 0.0, -5.0, None),
    ]


def test_city_baseline_year_and_outcome_window_are_configurable(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        parcels=[parcel(0), parcel(1, city="ELSEWHERE"), parcel(2, city="ELSEWHERE")],
        permits=[
            demolition("in", "2021-06-30", pins='["P1"]'),
            demolition("out", "2021-07-01", pins='["P2"]'),
        ],
        assessed_values=[
            {"pin": "P1", "year": 2015, "board_land": 100.0},
            {"pin": "P1", "year": 2020, "board_land": 150.0},
        ],
    )
    study = Study(
        "ELSEWHERE",
        2020,
        baseline_year=2015,
        outcome=DateRange(date(2021, 1, 1), date(2021, 6, 30)),
    )
    features_df = build_feature_table(
        SourceFolder(spark, source_dir), study, [PIN, LABEL, "land_val_change_pct"]
    )
    assert collect_sorted_rows(features_df) == [("P1", 1.0, 0.5), ("P2", 0.0, None)]


def test_post_snapshot_records_do_not_leak_into_features(spark, city, features):
    sources = dict(SourceFolder(spark, city))
    year_columns = {
        "assessed_values": F.col("year"),
        "building_characteristics": F.col("year"),
        "permits": F.year("issue_date"),
        "violations": F.year("violation_date"),
        "property_sales": F.year("daterecorded"),
    }
    sources |= {
        name: sources[name].filter(year <= 2023).repartition(5)
        for name, year in year_columns.items()
    }
    columns = [column for column in FEATURE_TABLE_COLUMNS if column != LABEL]
    assert collect_sorted_rows(
        build_feature_table(sources, Study(), columns)
    ) == collect_sorted_rows(features, *columns)


def test_reads_only_sources_required_by_requested_columns(spark, city):
    source_folder = SourceFolder(spark, city)
    sources = {
        name: source_folder[name] for name in ("parcels", "building_characteristics")
    }
    assert build_feature_table(sources, Study(), ["lot_size_sf"]).count() > 0
    with pytest.raises(KeyError, match="zoning_districts"):
        build_feature_table(sources, Study(), ["underbuilt_ratio"])
