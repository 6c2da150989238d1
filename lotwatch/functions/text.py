"""Address normalization and parsing of JSON embedded in land records."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def address_key(address: Column | str) -> Column:
    """Return a case-insensitive join key for an address. Whitespace and spelling must match exactly."""
    return F.lower(address)


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a constant string array that is sent to Spark as a single literal, regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def get_json_field(json_object: Column, name: str) -> Column:
    """Extract a top-level field of a JSON object as a string. Return null for any other input."""
    return _parse_json(
        json_object,
        f"struct<`{name}`: string>",
        f'{{{json.dumps(name)}:"',
        '"}',
        F.struct,
    )[name]


def json_elements(json_array: Column) -> Column:
    """Parse a JSON array into strings, preserving null elements. Return null for any other input."""
    return _parse_json(json_array, "array<string>", '["', '"]', F.array)


def _parse_json(
    text: Column,
    schema: str,
    prefix: str,
    suffix: str,
    wrap_sentinel: Callable[[Column], Column],
) -> Column:
    """Parse exactly one JSON value, returning null if there is trailing content.

    Spark's parser stops after the first value and ignores the rest. The text is therefore wrapped in
    an array, followed by a sentinel containing its own hash. The text is a single complete value only
    if the sentinel is parsed as the second and last element.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(f",{prefix}"), sentinel, F.lit(f"{suffix}]")
    )
    parsed = F.array(
        F.from_json(wrapped_json, f"array<{schema}>", _STRICT_JSON_OPTIONS)
    )
    return F.transform(
        parsed,
        lambda items: F.when(
            (F.size(items) == 2) & (F.get(items, 1) == wrap_sentinel(sentinel)),
            items[0],
        ),
    )[0]
