"""Tests that column expressions match plain Python results, with ANSI mode on and off."""

from __future__ import annotations

import math
import random
import sys
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from quotemill.functions import aggregates, dates, numbers, text
from tests import brute_force
from tests.awkward_tables import NUMBERS
from tests.support import collect_rows, settings

WHITESPACE_CHARS = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    def evaluate_column(column_fn, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [result for (result,) in df.select(column_fn(col("value"))).collect()]

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate_column


def test_strip_and_normalize_ticker_handle_all_unicode_whitespace(evaluate):
    templates = ["{0}", "a{0}", "{0}a", " {0} a{0}b {0} ", "é{0}", "{0}😀"]
    values = [
        template.format(char)
        for template in templates
        for char in [*WHITESPACE_CHARS, "", "\0", "​"]
    ]
    assert evaluate(text.strip, values) == [value.strip() for value in values]
    assert evaluate(text.normalize_ticker, values) == [
        "".join(value.split()) for value in values
    ]


def test_is_ascii_matches_python_for_every_byte(evaluate):
    values = [b"", *(b"a" + bytes([code]) for code in range(256))]
    assert evaluate(text.is_ascii, values, "binary") == [
        value.isascii() for value in values
    ]


def test_digits_to_long_ignores_non_digits(evaluate):
    cases = {
        "007": 7,
        "-12.5": 125,
        "12.0": 120,
        "+3": 3,
        " 4 2": 42,
        "1e3": 13,
        "٣1": 1,
    }
    cases |= {"9" * 18: 10**18 - 1, "": None, " - ": None, ".": None, None: None}
    assert evaluate(numbers.digits_to_long, cases) == list(cases.values())


def test_parse_number_accepts_only_finite_decimals(evaluate):
    assert evaluate(numbers.parse_number, NUMBERS) == [
        brute_force.number(n) for n in NUMBERS
    ]


def test_parse_integer_accepts_only_int64_values(evaluate):
    values = [str(2**63 - 1), str(2**63), str(-(2**63)), " +7 ", "1.0"]
    assert evaluate(numbers.parse_integer, values) == [
        2**63 - 1,
        None,
        -(2**63),
        7,
        None,
    ]


def test_two_decimals_matches_python_formatting(evaluate):
    rng = random.Random(1)
    values = [i / 1000 for i in range(-3000, 3000)] + [
        2.0**46 + 0.125,
        -(2.0**47) - 0.25,
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randrange(16) for _ in range(2000)]
    assert evaluate(numbers.two_decimals, values, "double") == [
        f"{v:.2f}" for v in values
    ]


def test_pct_change_from_zero_and_non_finite_values_are_null(evaluate):
    def pct_change_to_three(start_value):
        return numbers.pct_change(start_value, lit(3.0))

    assert evaluate(pct_change_to_three, [2.0, 0.0, None], "double") == [
        50.0,
        None,
        None,
    ]
    non_finite = [math.nan, math.inf, -math.inf]
    assert evaluate(numbers.finite, [1.0, *non_finite], "double") == [
        1.0,
        None,
        None,
        None,
    ]


def test_parse_date_requires_valid_yyyymmdd(evaluate):
    invalid = [
        "20250229",
        "20251301",
        "00000101",
        "2025012",
        "202501021",
        "2025-1-2",
        "20250102\n",
        "",
    ]
    assert evaluate(dates.parse_date, ["20240229", *invalid]) == [date(2024, 2, 29)] + [
        None
    ] * len(invalid)
    with pytest.raises(SparkRuntimeException, match="Not a yyyyMMdd date: 20250229"):
        evaluate(lambda value: dates.parse_date(value, strict=True), invalid[:1])


def test_utc_date_ignores_session_time_zone(evaluate):
    midnights = [datetime(year, 1, 1, tzinfo=UTC) for year in (1969, 2025)]
    timestamps = [
        ts - timedelta(microseconds=offset) for ts in midnights for offset in (0, 1)
    ]
    assert evaluate(dates.utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]


def test_day_bitmap_counts_distinct_days_in_leap_year(spark):
    days_df = spark.range(2000).selectExpr("id % 7 AS part", "int(id % 366) + 1 AS day")
    bitmaps_df = days_df.groupBy("part").agg(aggregates.day_bitmap("day").alias("days"))
    merged_df = bitmaps_df.agg(aggregates.day_bitmap_union("days").alias("days"))
    assert collect_rows(merged_df.select(aggregates.day_bitmap_count("days"))) == [
        (366,)
    ]
