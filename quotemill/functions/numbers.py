"""Expressions for parsing, comparing and formatting numbers."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    lit,
    regexp_replace,
    rint,
    try_divide,
    when,
)

_INTEGER_PATTERN = r"\A *[+-]?[0-9]++ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"

# At or above this magnitude, adjacent doubles are more than 0.01 apart.
_CENT_PRECISION_LIMIT = 2.0**46


def blank_non_digits(text: Column) -> Column:
    """Replace every character other than 0-9 with a space, preserving character positions."""
    return regexp_replace(text, "[^0-9]", " ")


def digits_to_long(text: Column) -> Column:
    """Parse only the digits 0-9, so ``-12.5`` becomes 125. Return null if there are none."""
    # The cast handles clean values, so the much slower regex only runs on malformed ones.
    digits = regexp_replace(text, "[^0-9]", "")
    return F.abs(coalesce(text.try_cast("long"), digits.try_cast("long")))


def implied_decimal(unscaled: Column, scale: int = 2) -> Column:
    """Convert an integer with ``scale`` implied decimal places to a double."""
    return unscaled / lit(10.0**scale)


def exact_implied_decimal(unscaled: Column, scale: int = 2) -> Column:
    """Like :func:`implied_decimal`, but return a decimal to keep up to 18 digits exact."""
    scaled = unscaled.cast("decimal(18,0)") * lit(Decimal(1).scaleb(-scale))
    return scaled.cast(f"decimal(18,{scale})")


def to_cents(price: Column) -> Column:
    """Convert a decoded price to integer cents for exact comparisons."""
    return rint(price * 100).cast("long")


def is_finite(number: Column) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(number) < lit(math.inf)


def finite(number: Column) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(number), number)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number; invalid input (``12,50``, ``NaN``, ``1d``) returns null."""
    return when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed 64-bit integer; any other input returns null."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def pct_change(first: Column, last: Column) -> Column:
    """Return the percentage change from ``first`` to ``last``, or null if ``first`` is 0."""
    return try_divide(last - first, first) * 100.0


def two_decimals(number: Column) -> Column:
    """Format a double with two decimals and no grouping, rounding its exact value half to even."""

    def format_number(value: Column, pattern: str) -> Column:
        return call_function("format_number", value, lit(pattern))

    # The formatter only emits enough digits to uniquely identify a double. For very large values
    # these end before the second decimal, so format the fractional part separately.
    large_value_text = concat(
        number.try_cast("long").cast("string"), format_number(F.abs(number) % 1, ".00")
    )
    return coalesce(
        when(F.abs(number) >= _CENT_PRECISION_LIMIT, large_value_text),
        format_number(number, "0.00"),
    )
