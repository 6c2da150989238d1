"""Tests for physical plan properties that only matter on large or skewed data."""

from __future__ import annotations

from threading import Event
from types import SimpleNamespace

import numpy as np
import pytest
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch import session
from lotwatch.features.columns import LABEL, NUMERIC_FEATURES, PIN, PROBABILITY
from lotwatch.features.table import build_feature_table
from lotwatch.model.encoding import CATEGORIES
from lotwatch.model.growth import BoostSettings
from lotwatch.model.risk import RiskModel
from lotwatch.operators import frames
from lotwatch.operators.frames import fan_out_join, skew_join, union_all
from lotwatch.operators.proximity import count_within
from lotwatch.operators.spatial import intersects_join
from lotwatch.plans import geography, linking, parcels
from lotwatch.sources.tables import SourceFolder
from lotwatch.study import Study
from tests.helpers import (
    demolition,
    lot_shape,
    point_on_lot,
    parcel,
    permit,
    rectangle,
    collect_sorted_rows,
    table,
    tasks_of,
)


def executed_plan(df: DataFrame) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        linking.permit_parcel_links,
        geography.nearby_demolitions,
        geography.area_demolition_counts,
        parcels.parcel_zoning,
    ],
)
def test_joins_use_sort_merge_without_python_udfs(spark, city, like_a_cluster, query):
    plan = executed_plan(query(spark, city))
    assert "SortMergeJoin" in plan
    assert not [
        node
        for node in ("Cartesian", "NestedLoop", "BroadcastExchange", "Python", "Window")
        if node in plan
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, city, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = executed_plan(parcels.violation_features(spark, city))
    assert "GreaterThanOrEqual(violation_date,2018-01-01)" in plan
    assert "EqualTo(city,TARNWICK)" in plan
    assert "geom_2025" not in plan


def test_feature_table_scans_parcels_and_permits_three_times_each(spark, town):
    sources = dict(SourceFolder(spark, town))
    scan_counts = {
        name: spark.sparkContext.accumulator(0) for name in ("parcels", "permits")
    }

    def with_scan_counter(name: str) -> DataFrame:
        def count_scan(batches):
            scan_counts[name].add(1)
            yield from batches

        return sources[name].mapInArrow(count_scan, sources[name].schema)

    build_feature_table(
        sources | {name: with_scan_counter(name) for name in scan_counts}, Study()
    ).collect()
    assert {name: count.value for name, count in scan_counts.items()} == {
        "parcels": 3,
        "permits": 3,
    }


@pytest.fixture
def splitting_small_partitions(settings, like_a_cluster) -> None:
    settings(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )


@pytest.mark.usefixtures("splitting_small_partitions")
def test_spatial_join_splits_skewed_grid_cell(spark):
    x = F.when(F.col("id") % 3 == 0, 25).otherwise(F.col("id")).cast("double")
    points_df = spark.range(60_000, numPartitions=8).select(
        F.xxhash64("id").alias("payload"),
        F.struct(x.alias("x"), F.lit(50.0).alias("y")).alias("spot"),
    )
    shapes_df = table(
        spark,
        "parcel_shapes",
        [{"pin14": str(i), "geom": lot_shape(i)} for i in range(600)],
    )
    assert "skew=true" in executed_plan(
        intersects_join(points_df, "spot", shapes_df, "geom")
    )


@pytest.mark.usefixtures("splitting_small_partitions")
def test_skew_join_splits_hot_key_when_joining_to_aggregate(spark):
    skewed_df = spark.range(60_000, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key"),
        F.xxhash64("id").alias("payload"),
    )
    counts_df = spark.range(60_000).groupBy((F.col("id") % 50_000).alias("key")).count()
    assert "skew=true" not in executed_plan(skewed_df.join(counts_df, "key"))
    assert "skew=true" in executed_plan(skew_join(skewed_df, counts_df, ["key"]))


@pytest.mark.parametrize("spacing_ft, own_points", [(0.3, 1), (5_000, 1), (5_000, 2)])
def test_multi_point_permits_sharing_a_point_do_not_cause_task_skew(
    spark, spacing_ft, own_points
):
    corners = [
        (100 * column, 100 * row) for column in range(-15, 15) for row in range(-15, 15)
    ]
    shapes = [
        {"pin14": f"{x},{y}", "geom": [[rectangle(x, y, x + 50, y + 50)]]}
        for x, y in corners
    ]
    permits_df = spark.range(1, 10_001).selectExpr(
        "id", f"explode(sequence(0, {own_points})) AS step"
    )
    permits_df = permits_df.selectExpr(
        "id", f"struct(id * step * {spacing_ft}D AS x, 0D AS y) AS spot"
    )
    with tasks_of(spark) as tasks:
        actual = collect_sorted_rows(
            count_within(
                permits_df,
                "id",
                "spot",
                table(spark, "parcel_shapes", shapes),
                "geom",
                1640,
                {"n": F.lit(True)},
            )
        )

    x_coords = np.outer(np.arange(own_points + 1), np.arange(1, 10_001)) * spacing_ft
    nearby_masks = {
        f"{x},{y}": (
            np.hypot(x_coords - x_coords.clip(x, x + 50), np.clip(0, y, y + 50)) <= 1640
        ).any(0)
        for x, y in corners
    }
    assert actual == sorted(
        (pin, mask.sum()) for pin, mask in nearby_masks.items() if mask.any()
    )
    assert max(task.shuffled for task in tasks) < 50_000


def test_fan_out_join_salts_key_with_few_rows_but_many_pairs(spark, monkeypatch):
    monkeypatch.setattr(frames, "PAIRS_PER_TASK", 10_000)
    left_df, right_df = (
        spark.range(3_000).selectExpr("IF(id < 1000, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    partition_counts_df = (
        fan_out_join(left_df.coalesce(1), right_df, ["key"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    pair_counts = [count for _, count in partition_counts_df.collect()]
    assert sum(pair_counts) == 1_002_000 and max(pair_counts) < 300_000


def test_feature_table_avoids_join_explosion_on_shared_address_and_location(spark):
    """A many-to-many join of these parcels with their permits and violations would produce billions of rows."""
    num_copies = 50_000

    def replicate_row(
        table_name: str, row: dict, id_col: str | None = None
    ) -> DataFrame:
        df = table(spark, table_name, [row]).withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.lit(num_copies)))
        )
        return (df.withColumn(id_col, F.concat(id_col, "copy")) if id_col else df).drop(
            "copy"
        )

    permits = [
        permit("by address", address="0 MAIN ST", cost=1.0),
        permit("by location", at=point_on_lot(0), cost=1.0),
        demolition("recent", "2023-01-01", at=point_on_lot(0)),
        demolition("outcome", address="0 MAIN ST"),
    ]
    sources = {
        "parcels": replicate_row("parcels", parcel(0), "pin14"),
        "parcel_shapes": table(spark, "parcel_shapes", []),
        "permits": union_all(
            replicate_row("permits", row, "permit_") for row in permits
        ),
        "violations": replicate_row(
            "violations",
            {"address": "0 MAIN ST", "violation_date": permits[0]["issue_date"]},
        ),
    }
    columns = [
        "renovation_investment",
        "nearby_demo_count_2yr",
        "violation_count_5yr",
        "demolished_within_3yr",
    ]
    actual_df = build_feature_table(sources, Study(), columns).groupBy(*columns).count()
    assert collect_sorted_rows(actual_df) == [
        (2 * num_copies, num_copies, num_copies, 1, num_copies)
    ]


def test_model_training_scoring_and_importance_send_only_small_results_to_driver(
    spark, like_a_cluster
):
    # Synthetic parcels with random features.
    features_df = spark.range(20_000, numPartitions=2).select(
        F.col("id").cast("string").alias(PIN),
        (F.col("id") % 10 == 0).cast("double").alias(LABEL),
        *(F.rand(seed).alias(name) for seed, name in enumerate(NUMERIC_FEATURES)),
        *(
            (F.col("id") % 7).cast("string").alias(category.column)
            for category in CATEGORIES
        ),
    )
    with tasks_of(spark) as tasks:
        model = RiskModel.train(features_df, BoostSettings(10, 4))
        assert (
            model.score(features_df).filter(F.col(PROBABILITY).between(0, 1)).count()
            == 20_000
        )
        assert len(model.importance(features_df).collect()) == len(
            model.encoder.feature_names
        )
    assert 0 < max(task.result_bytes for task in tasks) < 100_000


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "setting, size",
    [("-1", -1), ("10485760b", 10 << 20), ("64MB", 64 << 20), ("2k", 2048)],
)
def test_broadcast_threshold_parses_size_units(spark, settings, setting, size):
    settings({"spark.sql.autoBroadcastJoinThreshold": setting})
    assert session.broadcast_threshold(spark) == size


def test_configure_preserves_user_settings(spark, settings):
    settings({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    assert (
        session.configure(spark).conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin")
        == "false"
    )


@pytest.mark.parametrize("refused", [False, True])
def test_run_concurrently_trims_native_heap_and_tolerates_trim_errors(
    spark, monkeypatch, refused
):
    original_trim = session.trim_native_heap
    trim_called = Event()

    def trim_spy(spark_session):
        trim_called.set()
        if refused:
            raise Py4JError("made-up refusal")
        return original_trim(spark_session)

    monkeypatch.setattr(session, "trim_native_heap", trim_spy)
    assert session.run_concurrently(
        spark, [lambda: trim_called.wait(10), lambda: "quick"]
    ) == [True, "quick"]
