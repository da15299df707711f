"""Decode raw fixed-width lines into typed quotes, entirely in the JVM.

Building these expressions takes thousands of Py4J calls, so they are cached.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    octet_length,
    struct,
    substring,
    when,
)

from quotemill.functions.dates import parse_date
from quotemill.functions.numbers import (
    blank_non_digits,
    digits_to_long,
    exact_implied_decimal,
    implied_decimal,
)
from quotemill.functions.text import is_ascii, normalize_ticker, slice_trim, strip
from quotemill.layout import (
    FIELDS,
    LEADING_TEXT_LENGTH,
    RECORD_LENGTH,
    Field,
    FieldKind,
    quote_prefixes,
)

ALL_FIELDS = tuple(FIELDS)
CORE_FIELDS = ("trade_date", "ticker", "close")
ACTIVITY_FIELDS = ("trades", "quantity")


def record_type(line: Column) -> Column:
    """Extract the record type (first two characters, trimmed), or an empty string if null."""
    field = FIELDS["record_type"]
    return coalesce(slice_trim(line, field.start, field.end), lit(""))


def quote_date(line: Column, strict: bool = False) -> Column:
    """Parse the trade date from a quote line."""
    field = FIELDS["trade_date"]
    return parse_date(line.substr(field.start, field.width), strict)


def number_section(line: Column) -> Column:
    """Extract the bytes from the first numeric field to the end of the record."""
    start = octet_length(line.substr(1, LEADING_TEXT_LENGTH)) + 1
    return substring(line.cast("binary"), start, RECORD_LENGTH - LEADING_TEXT_LENGTH)


def is_usable() -> Column:
    """Check that a decoded quote has the trade date and close price every analysis requires."""
    return col("trade_date").isNotNull() & col("close").isNotNull()


def filter_quote_records(lines: DataFrame, years: Sequence[int] = ()) -> DataFrame:
    """Filter to quote records, limited to ``years`` if given. Supports Parquet filter pushdown."""
    return lines.filter(reduce(or_, map(col("line").startswith, quote_prefixes(years))))


def get_years_to_read(*years: int | None) -> tuple[int, ...]:
    """Return the years to read, or an empty tuple (all years) if any period has no year filter."""
    return () if None in years else years


def filter_markets(lines: DataFrame, *markets: str) -> DataFrame:
    """Filter raw lines by three-digit market code, before the cost of decoding them."""
    field = FIELDS["market_type"]
    return lines.filter(col("line").substr(field.start, field.width).isin(*markets))


def decode_quotes(
    lines: DataFrame, fields: Sequence[str] = ALL_FIELDS, strict_dates: bool = False
) -> DataFrame:
    """Return one row per quote line, with the typed ``fields`` appended to the input columns.

    Parsing is lenient: short lines yield truncated or blank fields, and invalid dates or numbers
    without digits yield null. With ``strict_dates``, an invalid date fails the job instead.
    """
    return _with_fields(filter_quote_records(lines), fields, strict_dates)


def usable_quotes(
    lines: DataFrame, fields: Sequence[str] = ACTIVITY_FIELDS, years: Sequence[int] = ()
) -> DataFrame:
    """Decode ticker, date, close and ``fields``, dropping quotes with a null date or close."""
    field_names = [name for name in ALL_FIELDS if name in (*CORE_FIELDS, *fields)]
    _validate_field_names(fields)
    quotes = _with_fields(filter_quote_records(lines, years), field_names)
    # A filter would be pushed below the projection and decode its fields a second time.
    return quotes.select(
        *lines.columns, inline(when(is_usable(), array(struct(*field_names))))
    )


def _validate_field_names(field_names: Sequence[str]) -> None:
    unknown = [name for name in field_names if name not in FIELDS]
    if unknown:
        raise ValueError(f"Unknown quote fields {unknown}; choose from {list(FIELDS)}")


def _with_fields(
    records: DataFrame, field_names: Sequence[str], strict_dates: bool = False
) -> DataFrame:
    _validate_field_names(field_names)
    prepared = records
    for name, expr in _tail_steps():
        prepared = prepared.withColumn(name, expr)
    return prepared.select(
        *records.columns, *(_decode_field(FIELDS[n], strict_dates) for n in field_names)
    )


@cache
def _tail_steps() -> tuple[tuple[str, Column], ...]:
    """Return the steps that build ``_tail``, where byte offsets match character offsets.

    Spark scans a string from the start to locate a character, which for the later fields would
    dominate the decoding cost. Binary values can be sliced directly. Accents normally occur only
    in the leading text; if the rest isn't ASCII (``_ascii``), its non-digits are blanked first.
    """
    line, tail = col("line"), col("_tail")
    digits = blank_non_digits(line.substr(LEADING_TEXT_LENGTH + 1, RECORD_LENGTH)).cast(
        "binary"
    )
    return (
        ("_tail", number_section(line)),
        ("_ascii", is_ascii(tail)),
        ("_tail", when(col("_ascii"), tail).otherwise(digits)),
    )


@cache
def _decode_field(field: Field, strict_dates: bool) -> Column:
    line = col("line")
    line_slice = line.substr(field.start, field.width)
    tail_slice = substring(
        "_tail", field.start - LEADING_TEXT_LENGTH, field.width
    ).cast("string")
    match field.kind:
        case FieldKind.TEXT if field.start > LEADING_TEXT_LENGTH:
            value = strip(when(col("_ascii"), tail_slice).otherwise(line_slice))
        case FieldKind.TEXT:
            value = strip(line_slice)
        case FieldKind.TICKER:
            value = normalize_ticker(line_slice)
        case FieldKind.DATE:
            value = quote_date(line, strict_dates)
        case FieldKind.COUNT:
            value = digits_to_long(tail_slice)
        case FieldKind.MONEY:
            value = implied_decimal(digits_to_long(tail_slice), field.implied_decimals)
        case FieldKind.EXACT_MONEY:
            value = exact_implied_decimal(
                digits_to_long(tail_slice), field.implied_decimals
            )
    # Repeat the expression so subexpression elimination compiles it into a separate method.
    # Inlining every field would generate a single method too large for the JVM to JIT-compile.
    return greatest(value, value).alias(field.name)
