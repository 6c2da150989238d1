"""Tests for column functions. The malformed inputs are synthetic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwatch.functions.geometry import point_from_geojson, shape_from_geojson
from lotwatch.functions.numbers import parse_number, ratio, to_cents
from lotwatch.functions.text import address_key, json_elements, get_json_field
from tests.helpers import point, ring


def apply_column_function(
    spark, function: Callable[[Column], Column], inputs, data_type: str = "string"
) -> list:
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return df.select(function(F.col("value"))).toArrow()[0].to_pylist()


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {
        " 12 ": 12,
        "1925.0": 1925,
        "1.2e+03": 1200,
        "-.5": -0.5,
        "+7.": 7,
        "0": 0,
    }
    invalid_inputs = [
        "",
        " ",
        "n/a",
        "1,200",
        "12f",
        "12d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "12\n",
        "\t12",
        "١٢",
        ".",
        None,
    ]
    assert apply_column_function(
        spark, parse_number, [*valid_cases, *invalid_inputs]
    ) == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_ratio_requires_positive_denominator(spark):
    ratios = apply_column_function(
        spark,
        lambda value: ratio(F.lit(1.0), value),
        [2.0, 0.0, -2.0, None, float("nan")],
        "double",
    )
    assert ratios == [0.5, None, None, None, None]


def test_to_cents_is_exact_for_whole_cents_and_preserves_fractions(spark):
    assert apply_column_function(
        spark, to_cents, [0.07, 1.15, -758.03, 0.125], "double"
    ) == [7, 115, -75803, 12.5]


def test_address_key_normalizes_case_only(spark):
    assert apply_column_function(spark, address_key, ["1 ÉLM St ", None]) == [
        "1 élm st ",
        None,
    ]


def test_get_json_field_reads_only_top_level_fields_of_valid_objects(spark):
    valid_cases = {
        '{"agent": {"name": "A"}, "name": " B\\u00e9\\n"} ': " Bé\n",
        '{"name": ""}': "",
    }
    invalid_inputs = ['{"agent": {"name": "A"}}', '{"name": null}', None]
    invalid_inputs += ['[{"name": "A"}]', "{'name': 'A'}", '{"name": "A"} x']
    invalid_inputs += [
        '{"name":"X LLC"} junk }',
        '{"name": "A"}{"name": "B"}',
        '{"name": "A"}, {"name": "B"}',
        '{"name": "A"}]',
    ]
    names = apply_column_function(
        spark,
        lambda record: get_json_field(record, "name"),
        [*valid_cases, *invalid_inputs],
    )
    assert names == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_json_elements_parses_only_valid_arrays(spark):
    valid_cases = {' ["01", null, "01"]\n': ["01", None, "01"], "[]": []}
    invalid_inputs = ['"01"', '{"a": 1}', '["01"', "['01']", '["01"] x', "", None]
    invalid_inputs += [
        '["A"]["B"]',
        '["A"] junk ]',
        '["A"]]',
        '["A"],["B"]',
        '["A"],["B"]] x',
        '1,["A"]',
        '["A",]',
        "null",
        " ",
    ]
    assert apply_column_function(
        spark, json_elements, [*valid_cases, *invalid_inputs]
    ) == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_parses_geojson_points_and_shapes(spark):
    coordinates = "[[[0, 0], [4, 0], [0, 3.5], [0, 0]]]"
    geojson_inputs = [
        f'{{"type": "Polygon", "coordinates": {coordinates}}}',
        f'{{"type": "MultiPolygon", "coordinates": [{coordinates}]}}',
        '{"type": "Point", "coordinates": [1, -2]}',
        None,
    ]
    triangle = [[ring((0, 0), (4, 0), (0, 3.5))]]
    assert apply_column_function(spark, shape_from_geojson, geojson_inputs) == [
        triangle,
        triangle,
        None,
        None,
    ]
    assert apply_column_function(spark, point_from_geojson, geojson_inputs) == [
        None,
        None,
        point(1, -2),
        None,
    ]
