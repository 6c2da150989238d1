from __future__ import annotations

import json
import random
from itertools import combinations_with_replacement, pairwise

import pytest
from pyspark.sql import functions as F

from lotwatch.operators.clusters import cluster_by_distance
from lotwatch.operators.components import connected_components
from lotwatch.operators.proximity import count_within
from lotwatch.plans import geography, linking
from lotwatch.study import Study
from tests import brute_force
from tests.helpers import (
    demolition,
    lot_shape,
    point_on_lot,
    parcel,
    permit,
    point,
    rectangle,
    ring,
    collect_sorted_rows,
    run_sql,
    table,
    write_sources,
)


def brute_force_clusters(sites: list[tuple], max_ft: float) -> list[tuple]:
    pairs = combinations_with_replacement(sites, 2)
    neighbours = [
        (a, b)
        for (a, ax, ay), (b, bx, by) in pairs
        if (ax - bx) ** 2 + (ay - by) ** 2 <= max_ft**2
    ]
    return brute_force.components(neighbours)


def test_count_within_counts_distinct_events_per_shape(spark):
    rng = random.Random(2)
    points = [
        point(rng.randrange(0, 400, 5), rng.randrange(0, 400, 5)) for _ in range(12)
    ]
    permit_ids = [None, *map(str, range(80))]
    events = [
        permit(rng.choice(permit_ids), at=rng.choice([None, *points]))
        for _ in range(200)
    ]
    shapes = [
        {"pin14": str(x), "geom": [[ring((x, 100), (x + 30, 120), (x, 250))]]}
        for x in range(-200, 600, 40)
    ]

    permits_df = table(spark, "permits", events)
    shapes_df = table(spark, "parcel_shapes", shapes)
    counts_df = count_within(
        permits_df, "permit_", "geom_3435", shapes_df, "geom", 100, {"all": F.lit(True)}
    )

    expected = []
    for shape in shapes:
        nearby_points = [
            pt
            for pt in points
            if brute_force.squared_distance(pt, shape["geom"]) <= 100**2
        ]
        if nearby_ids := {
            event["permit_"] for event in events if event["geom_3435"] in nearby_points
        } - {None}:
            expected.append((shape["pin14"], len(nearby_ids)))
    assert collect_sorted_rows(counts_df) == sorted(expected)


def test_approx_counts_are_bounded_by_exact_counts_at_smaller_and_larger_radii(
    spark, tmp_path
):
    rng = random.Random(3)
    large_shape = [[rectangle(0, 300, 2_000, 1_500)]]
    parcels = [
        *map(parcel, range(30)),
        parcel(30, geom_2025=large_shape),
        parcel(31, geom_2025=[]),
        parcel(900),
    ]
    permits = [
        demolition(
            str(rng.randrange(400)),
            "2023-01-01",
            at=point(rng.uniform(-2e3, 5e3), rng.uniform(-2e3, 3e3)),
        )
        for _ in range(500)
    ]
    source_dir = write_sources(
        tmp_path,
        parcels=parcels,
        permits=[*permits, demolition("unplaced", "2023-01-01")],
    )

    estimates = dict(
        collect_sorted_rows(geography.approx_nearby_demolitions(spark, source_dir))
    )
    lower, upper = (
        dict(
            collect_sorted_rows(
                geography.nearby_demolitions(spark, source_dir, Study(radius_ft=r))
            )
        )
        for r in (1476, 1804)
    )
    assert set(estimates) == {row["pin14"] for row in parcels} - {"P31"}
    assert all(
        lower.get(pin, 0) <= estimate <= upper.get(pin, 0)
        for pin, estimate in estimates.items()
    )


def test_connected_components_merges_long_chain_across_small_batches(
    spark, like_a_cluster
):
    rng = random.Random(4)
    chain = [f"n{node_id}" for node_id in rng.sample(range(10_000), 300)]
    edges = [
        *pairwise(chain),
        *(("hub", f"spoke{i}") for i in range(100)),
        ("alone", "alone"),
        ("é", "z"),
        ("z", "é"),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a string, b string"), edges_per_batch=16
    )
    assert collect_sorted_rows(components_df) == brute_force.components(edges)


def test_site_groups_match_brute_force(spark, city):
    _, json_rows = run_sql(
        city, "SELECT DISTINCT pins_jsonb FROM permits WHERE pins_jsonb IS NOT NULL"
    )
    pin_lists = (
        [pin for pin in json.loads(text) if pin is not None] for (text,) in json_rows
    )
    expected = brute_force.components(
        (pins[0], pin) for pins in pin_lists for pin in pins
    )
    assert collect_sorted_rows(linking.permit_site_groups(spark, city)) == expected


def test_site_groups_ignore_empty_and_malformed_pin_lists(spark, tmp_path):
    raw_pin_lists = [
        '["b", null, "c"]',
        '["c", "a", "a"]',
        '["z"]',
        "[null]",
        "[]",
        "junk",
        '"q"',
        None,
    ]
    source_dir = write_sources(
        tmp_path,
        permits=[permit(None, None, None, pins=text) for text in raw_pin_lists],
    )
    sites = collect_sorted_rows(linking.permit_site_groups(spark, source_dir))
    assert sites == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("z", "z", 1)]


@pytest.mark.parametrize("max_comparisons", [1024, 2])
def test_clusters_match_brute_force_for_sparse_and_dense_cells(spark, max_comparisons):
    rng = random.Random(5)
    centres = [
        (rng.randrange(-3_000, 3_000), rng.randrange(-3_000, 3_000)) for _ in range(60)
    ]
    sites = [
        (f"B{i}-{j}", x + rng.randrange(150), y + rng.randrange(150))
        for i, (x, y) in enumerate(centres)
        for j in range(8)
    ]
    sites += [
        ("exact", 9_000, 0),
        ("tied", 9_300, 400),
        ("apart", 9_300, 901),
        ("two", 0, 9_000),
        ("two", 9_000, -10),
    ]
    events_df = table(
        spark,
        "permits",
        [
            permit(permit_id, at=point(x, y))
            for permit_id, x, y in [*sites, (None, 9_300, 650)]
        ],
    )

    clusters_df = cluster_by_distance(
        events_df, "permit_", "geom_3435", 500, max_comparisons
    )
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(sites, 500)


def test_hotspots_match_brute_force(spark, either_place):
    _, sites = run_sql(
        either_place,
        """SELECT permit_, geom_3435.x, geom_3435.y FROM permits
           WHERE _permit_type = 'PERMIT - WRECKING/DEMOLITION' AND year(issue_date) BETWEEN 2024 AND 2026
             AND permit_ IS NOT NULL AND isfinite(geom_3435.x + geom_3435.y)""",
    )
    assert collect_sorted_rows(
        geography.demolition_hotspots(spark, either_place)
    ) == brute_force_clusters(sites, 500)


def test_permit_with_malformed_pin_list_is_neither_linked_nor_reported_unmatched(
    spark, tmp_path
):
    permits = [
        demolition(text, pins=text, at=point_on_lot(1))
        for text in ('["P0"]["P1"]', '["P0"] junk ]', '["P0"]]')
    ]
    shapes = [{"pin14": "P1", "geom": lot_shape(1)}]
    source_dir = write_sources(
        tmp_path, parcels=[parcel(0), parcel(1)], parcel_shapes=shapes, permits=permits
    )
    assert (
        collect_sorted_rows(linking.demolition_labels(spark, source_dir))
        == collect_sorted_rows(linking.unmatched_permits(spark, source_dir))
        == []
    )


def test_proximity_queries_handle_extreme_coordinates(spark, tmp_path):
    extreme = -3.4e38
    sites = [
        ("a", extreme, extreme),
        ("b", extreme, extreme),
        ("c", extreme / 2, extreme),
        ("d", 1e18, 0),
        ("e", 1e18 + 384, 300),
        ("f", 1e18 - 512, 0),
    ]
    permits = [
        demolition(permit_id, issue_date, at=point(x, y))
        for permit_id, x, y in sites
        for issue_date in ("2023-01-01", "2025-01-01")
    ]
    rings = [
        rectangle(1e18, 0, 1e18 + 128, 50),
        ring(
            (1.1 * extreme, 1.1 * extreme),
            (0.7 * extreme, 1.1 * extreme),
            (extreme, 0.5 * extreme),
        ),
    ]
    parcels = [
        parcel(9),
        *(parcel(i, geom_2025=[[exterior]]) for i, exterior in enumerate(rings)),
    ]
    source_dir = write_sources(
        tmp_path,
        parcels=parcels,
        permits=[*permits, demolition("g", at=point(float("inf"), 0))],
    )
    assert collect_sorted_rows(
        geography.demolition_hotspots(spark, source_dir)
    ) == brute_force_clusters(sites, 500)
    assert [
        has_point
        for _, has_point in collect_sorted_rows(
            linking.unmatched_permits(spark, source_dir), "permit_", "has_point"
        )
    ] == [True] * 6 + [False]
    assert collect_sorted_rows(geography.nearby_demolitions(spark, source_dir)) == [
        ("P0", 3),
        ("P1", 2),
    ]
    assert collect_sorted_rows(
        geography.approx_nearby_demolitions(spark, source_dir)
    ) == [("P0", 3), ("P1", 2), ("P9", 0)]
