"""Numeric expressions that always represent missing values as null, never NaN.

Spark orders NaN above every number, so an unhandled NaN would pass checks like ``> 0``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal in ASCII digits, with optional surrounding spaces, sign, decimal point and exponent.
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def nan_to_null(number: Column | str) -> Column:
    return F.nanvl(number, F.lit(None).cast("double"))


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number, returning null if it is invalid.

    A plain cast would also accept ``12f``, ``0x1p3``, ``NaN`` and ``Infinity``.
    """
    number = text.try_cast("double")
    return F.when(
        text.cast("string").rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")),
        number,
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    return F.when(denominator > 0, nan_to_null(F.try_divide(numerator, denominator)))


def to_cents(dollars: Column) -> Column:
    """Convert dollars to cents, without rounding error for whole-cent amounts.

    Integer values sum exactly, so a total in cents does not depend on row order.
    """
    rounded_cents = F.rint(dollars * 100)
    return F.when(rounded_cents / 100 == dollars, rounded_cents).otherwise(
        dollars * 100
    )
