from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.operators import spatial
from lotwatch.sources.schemas import POINT, SHAPE
from tests import brute_force
from tests.helpers import assert_same_rows, point, rectangle, ring, collect_sorted_rows

L_SHAPE_RING = ring((0, 0), (4, 0), (4, 1), (1, 1), (1, 4), (0, 4))


def star(x: float, y: float, radius: float, num_spikes: int) -> list[dict]:
    vertices = []
    for i in range(2 * num_spikes):
        vertex_radius = radius * (1 if i % 2 else 0.7)
        angle = i * math.pi / num_spikes
        vertices.append(
            (
                x + round(vertex_radius * math.cos(angle)),
                y + round(vertex_radius * math.sin(angle)),
            )
        )
    return ring(*vertices)


SHAPES = {
    "square": [[rectangle(0, 0, 10, 10)]],
    "backwards": [[rectangle(-16, -16, 0, 0)[::-1]]],
    "holed": [[rectangle(-20, 4, -4, 20), rectangle(-16, 8, -8, 16)]],
    "ell": [[L_SHAPE_RING]],
    "diamond": [[ring((16, -12), (24, -4), (24, -4), (16, 4), (8, -4))]],
    "two_pieces": [[rectangle(12, 12, 16, 16)], [ring((20, 12), (28, 12), (20, 20))]],
    "star": [[star(0, 0, 24, 9), star(0, 0, 8, 4)]],
    "township": [[star(9_000, 0, 9_010, 12)]],
}


def create_shapes_df(spark, shapes: dict) -> DataFrame:
    return spark.createDataFrame(
        list(shapes.items()), f"name string, geom {SHAPE.simpleString()}"
    )


def create_points_df(spark, points: list) -> DataFrame:
    return spark.createDataFrame(
        list(enumerate(points)), f"id int, spot {POINT.simpleString()}"
    )


@pytest.fixture(scope="module")
def spots() -> list[dict]:
    rng = random.Random(1)
    grid_points = [point(x, y) for x in range(-28, 32, 4) for y in range(-28, 32, 4)]
    nearby_points = [
        point(rng.randint(-30, 30), rng.randint(-30, 30)) for _ in range(150)
    ]
    return (
        grid_points
        + nearby_points
        + [
            point(rng.randint(-500, 19_000), rng.randint(-9_500, 9_500))
            for _ in range(100)
        ]
    )


@pytest.fixture(scope="module")
def measured(spots) -> list[tuple]:
    """For each point-shape pair, return the exact squared distance and whether the point is off the boundary."""
    sq_edge_distances = [
        (i, name, brute_force.squared_edge_distance(pt, SHAPES[name]))
        for i, pt in enumerate(spots)
        for name in SHAPES
    ]
    return [
        (
            i,
            name,
            0 if brute_force.is_within(spots[i], SHAPES[name]) else sq_dist,
            sq_dist > 0,
        )
        for i, name, sq_dist in sq_edge_distances
    ]


@pytest.mark.parametrize(
    "cell_ft, broadcast_threshold", [(1, "10m"), (3, "-1"), (4, "4k"), (128, "10m")]
)
def test_spatial_joins_match_brute_force_across_cell_sizes(
    spark, settings, spots, measured, cell_ft, broadcast_threshold
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold})
    join_args = (
        create_points_df(spark, spots),
        "spot",
        create_shapes_df(spark, SHAPES),
        "geom",
    )

    intersections_df = spatial.intersects_join(*join_args, cell_ft)
    expected = sorted(
        (i, name, strictly_inside)
        for i, name, sq_dist, strictly_inside in measured
        if sq_dist == 0
    )
    assert (
        collect_sorted_rows(intersections_df, "id", "name", "strictly_inside")
        == expected
    )

    expected_nearby = [
        (i, name, math.sqrt(sq_dist))
        for i, name, sq_dist, _ in measured
        if sq_dist <= 25
    ]
    assert_same_rows(
        collect_sorted_rows(
            spatial.distance_join(*join_args, 5, cell_ft), "id", "name", "distance_ft"
        ),
        expected_nearby,
    )
    assert collect_sorted_rows(
        spatial.within_distance_join(*join_args, 5, cell_ft), "id", "name"
    ) == sorted(row[:2] for row in expected_nearby)


def test_prefilter_keeps_all_shapes_within_radius_and_drops_most_others(spark):
    corners = [(x, y) for x in range(-2_000, 2_000, 90) for y in range(-900, 900, 70)]
    shapes = {f"{x} {y}": [[rectangle(x, y, x + 250, y + 30)]] for x, y in corners} | {
        "township": SHAPES["township"]
    }
    points = [point(0, 0), point(-1_069, 355)]
    candidates_df = spatial.prefilter_nearby_shapes(
        create_points_df(spark, [*points, None]),
        "spot",
        create_shapes_df(spark, shapes),
        "geom",
        100,
    )

    candidate_names = {name for (name,) in collect_sorted_rows(candidates_df, "name")}
    nearby_names = {
        name
        for name in shapes
        for pt in points
        if brute_force.squared_distance(pt, shapes[name]) <= 100**2
    }
    assert nearby_names <= candidate_names and len(candidate_names) < len(shapes) / 2


def test_contains_join_excludes_boundary_and_holes(spark):
    points_df = create_points_df(
        spark, [point(-18, 6), point(-20, 6), point(-12, 12), point(-16, 12)]
    )
    contained_df = spatial.contains_join(
        points_df, "spot", create_shapes_df(spark, {"holed": SHAPES["holed"]}), "geom"
    )
    assert collect_sorted_rows(contained_df, "id") == [(0,)]


def test_point_fields_are_selectable_after_distance_join(spark):
    points_df = (
        create_points_df(spark, [point(4, 2)])
        .withColumn("note", F.lit("kept"))
        .checkpoint()
    )
    joined_df = spatial.distance_join(
        points_df, "spot", create_shapes_df(spark, {"ell": [[L_SHAPE_RING]]}), "geom", 5
    )
    assert collect_sorted_rows(
        joined_df, "spot.x", "spot.y", "note", "name", "distance_ft"
    ) == [(4, 2, "kept", "ell", 1)]


def test_spatial_joins_tolerate_null_and_malformed_geometry(spark):
    nan, extreme = float("nan"), 1e300
    invalid_shapes = [
        None,
        [],
        [[]],
        [[[]]],
        [None],
        [[None]],
        [[[None]]],
        [[[point(1, 1)]]],
        [[L_SHAPE_RING[:-2]]],
    ]
    invalid_shapes += [
        [[ring((0, 0), (invalid_x, 1), (1, 1))]]
        for invalid_x in (None, nan, extreme, float("inf"))
    ]
    shapes_df = create_shapes_df(
        spark,
        {"square": SHAPES["square"]}
        | {str(i): shape for i, shape in enumerate(invalid_shapes)},
    )
    points_df = create_points_df(
        spark,
        [point(5, 5), None, point(None, 5), point(nan, 5), point(extreme, -extreme)],
    )

    join_args = (points_df, "spot", shapes_df, "geom")
    for joined_df in (
        spatial.intersects_join(*join_args),
        spatial.distance_join(*join_args, 10),
    ):
        actual = collect_sorted_rows(joined_df, "id", "name")
        assert (0, "square") in actual and {i for i, _ in actual} == {0}
    assert ("square",) in collect_sorted_rows(
        spatial.with_centroid(shapes_df, "geom"), "name"
    )


def test_centroid_is_centre_of_mass(spark):
    offset = 10**9
    shapes = {
        "ell": [[L_SHAPE_RING]],
        "ell_restarted_and_reversed": [[(L_SHAPE_RING[2:] + L_SHAPE_RING[:3])[::-1]]],
        "ell_far_away": [
            [
                [
                    point(vertex["x"] + offset, vertex["y"] - offset)
                    for vertex in L_SHAPE_RING
                ]
            ]
        ],
        "holed": [[rectangle(0, 0, 4, 4), rectangle(2, 1, 3, 3)]],
        "two_pieces": [[rectangle(0, 0, 1, 1)], [rectangle(9, 0, 12, 1)[::-1]]],
        "rectangle": [[rectangle(-3, 0, 0, 5)]],
        "flat": [[ring((0, 0), (1, 1), (2, 2))]],
        "thin": [[rectangle(0, 0, 0, 5)]],
        "empty": [],
    }
    expected = [
        ("ell", 19 / 14, 19 / 14, 7.0),
        ("ell_restarted_and_reversed", 19 / 14, 19 / 14, 7.0),
        ("ell_far_away", offset + 19 / 14, 19 / 14 - offset, 7.0),
        ("holed", 27 / 14, 2.0, 14.0),
        ("two_pieces", 8.0, 0.5, 4.0),
        ("rectangle", -1.5, 2.5, 15.0),
    ]
    centroids_df = spatial.with_centroid(create_shapes_df(spark, shapes), "geom")
    assert_same_rows(collect_sorted_rows(centroids_df, "name", "centroid.*"), expected)
