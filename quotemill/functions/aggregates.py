"""Aggregate expressions. Fixed-size buffers allow map-side partial aggregation of skewed keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import collect_list, expr, sort_array, struct, when

# A set of days within one year is a 366-bit bitmap, stored in six 64-bit words.
_DAY_BITMAP_WORDS = range(6)


def total(col_name: str) -> Column:
    """Sum a count column exactly, treating nulls as 0. Return null on 64-bit overflow."""
    return expr(f"try_sum(coalesce({col_name}, 0))")


def sum_money(col_name: str) -> Column:
    """Sum a monetary column exactly as ``decimal(38,2)``, treating nulls as 0."""
    return expr(f"try_sum(cast(coalesce({col_name}, 0) AS decimal(38,2)))")


def sum_partial_totals(col_name: str) -> Column:
    """Sum partial totals, returning null if any of them overflowed to null."""
    return expr(
        f"CASE WHEN bool_and({col_name} IS NOT NULL) THEN try_sum({col_name}) END"
    )


def day_bitmap(day_of_year: str) -> Column:
    """Aggregate a group's day-of-year values for a single year into a bitmap."""
    bit = f"shiftleft(1L, {day_of_year} & 63)"
    words = (
        f"bit_or(if(shiftright({day_of_year}, 6) = {word}, {bit}, 0L))"
        for word in _DAY_BITMAP_WORDS
    )
    return expr(f"array({', '.join(words)})")


def day_bitmap_union(bitmap_col: str) -> Column:
    """Return the union of a group's day bitmaps."""
    words = (f"bit_or({bitmap_col}[{word}])" for word in _DAY_BITMAP_WORDS)
    return expr(f"array({', '.join(words)})")


def day_bitmap_count(bitmap_col: str) -> Column:
    """Count the days set in a bitmap."""
    return expr(
        " + ".join(f"bit_count({bitmap_col}[{word}])" for word in _DAY_BITMAP_WORDS)
    ).cast("long")


def collect_ordered_list(value: Column, *order_by: Column | str) -> Column:
    """Collect non-null values into an array, ascending by ``order_by``. For bounded groups only."""
    items = collect_list(
        when(value.isNotNull(), struct(*order_by, value.alias("_item")))
    )
    return sort_array(items)["_item"]
