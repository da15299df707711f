"""Data quality checks for delivered files, raw lines and decoded quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from quotemill.functions.dates import utc_date
from quotemill.functions.numbers import digits_to_long
from quotemill.functions.text import fingerprint, normalize_ticker, strip
from quotemill.layout import (
    DECLARED_COUNT,
    FIELDS,
    HEADER_TYPE,
    NUMERIC_FIELDS,
    PRICE_FIELDS,
    QUOTE_LAYOUT,
    QUOTE_TYPE,
    RECORD_LENGTH,
    TRAILER_TYPE,
)
from quotemill.operators.decode import (
    ACTIVITY_FIELDS,
    number_section,
    quote_date,
    filter_quote_records,
    record_type,
)

CONSISTENCY_FIELDS = (*PRICE_FIELDS, *ACTIVITY_FIELDS)

_VALID_NUMERIC_FIELDS_PATTERN = r"(?s)\A" + "".join(
    f"{'[0-9]' if field.numeric else '.'}{{{field.width}}}" for field in QUOTE_LAYOUT
)
# After the leading text, a typical record contains only digits, the ISIN and three more digits.
_STANDARD_NUMERIC_SECTION_PATTERN = r"\A[0-9]*[ -~]{12}[0-9]{3}\z"


def count_record_types(lines: DataFrame) -> DataFrame:
    """Count lines per record type, plus distinct files if a ``file_name`` column is present."""
    typed_lines = lines.withColumn("record_type", record_type(col("line")))
    if "file_name" not in lines.columns:
        return typed_lines.groupBy("record_type").agg(count("*").alias("line_count"))
    return (
        typed_lines.groupBy("record_type", "file_name")
        .count()
        .groupBy("record_type")
        .agg(F.sum("count").alias("line_count"), count("file_name").alias("file_count"))
    )


def classify_line(line: Column) -> Column:
    """Return 'header', 'trailer', 'accepted', or the first defect lenient decoding would misread."""
    ticker = FIELDS["ticker"]
    non_quote_reason = when(strip(line) != "", "unknown_type").otherwise("empty")
    # Fast path: this pattern matches nearly all lines and is several times faster than the full one.
    has_standard_numbers = (
        number_section(line).cast("string").rlike(_STANDARD_NUMERIC_SECTION_PATTERN)
    )
    return (
        when(line.startswith(HEADER_TYPE), "header")
        .when(line.startswith(TRAILER_TYPE), "trailer")
        .when(line.isNull() | ~line.startswith(QUOTE_TYPE), non_quote_reason)
        .when(length(line) != RECORD_LENGTH, "wrong_length")
        .when(quote_date(line).isNull(), "bad_date")
        .when(
            normalize_ticker(line.substr(ticker.start, ticker.width)) == "",
            "blank_ticker",
        )
        .when(
            has_standard_numbers | line.rlike(_VALID_NUMERIC_FIELDS_PATTERN), "accepted"
        )
        .otherwise("bad_number")
    )


def audit_deliveries(lines: DataFrame) -> DataFrame:
    """Validate each file's header and trailer, and count its late and duplicate quotes."""
    line = col("line")
    is_quote = line.startswith(QUOTE_TYPE)
    is_trailer = line.startswith(TRAILER_TYPE)
    declared_count = line.substr(DECLARED_COUNT.start, DECLARED_COUNT.width)
    file_stats = lines.groupBy("file_name").agg(
        count("*").alias("line_count"),
        count_if(is_quote).alias("quote_count"),
        (count_if(line.startswith(HEADER_TYPE)) > 0).alias("has_header"),
        max_by(
            digits_to_long(when(is_trailer, declared_count)),
            when(is_trailer, col("line_id")),
        ).alias("declared_count"),
        count_if(is_quote & (quote_date(line) < utc_date(col("received_at")))).alias(
            "late"
        ),
    )
    # Count duplicates as total quotes minus first occurrences to avoid a line-level join.
    first_seen_counts = (
        filter_quote_records(lines)
        .groupBy(fingerprint(line))
        .agg(min_by("file_name", "line_id").alias("file_name"))
        .groupBy("file_name")
        .agg(count("*").alias("first_seen"))
    )
    counts_match = col("declared_count").eqNullSafe(col("line_count"))
    return file_stats.join(first_seen_counts, "file_name", "left").select(
        "file_name",
        "line_count",
        "quote_count",
        "has_header",
        "declared_count",
        (col("has_header") & counts_match).alias("complete"),
        col("late").alias("late_quotes"),
        (col("quote_count") - coalesce("first_seen", lit(0))).alias("repeated_quotes"),
    )


def profile_numeric_fields(quotes: DataFrame) -> DataFrame:
    """Compute null count, zero count, min and max per numeric field and market in a single pass."""
    profiles = [
        struct(
            lit(name).alias("field"),
            count("*").alias("quote_count"),
            (count("*") - count(name)).alias("null_count"),
            count_if(col(name) == 0).alias("zero_count"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
        )
        for name in NUMERIC_FIELDS
    ]
    market_profiles = quotes.groupBy("market_type").agg(
        array(*profiles).alias("profiles")
    )
    return market_profiles.select("market_type", inline("profiles"))


def find_inconsistent_quotes(quotes: DataFrame) -> DataFrame:
    """Return quotes that fail cross-field validation, with the violated rules in ``problems``."""
    trades = col("trades")
    quantity = col("quantity")
    ask = col("best_ask")

    def is_out_of_range(name: str) -> Column:
        return (col(name) < col("low")) | (col(name) > col("high"))

    rules = {
        "zero_close": col("close") == 0,
        "high_below_low": col("high") < col("low"),
        "open_outside": is_out_of_range("open"),
        "close_outside": is_out_of_range("close"),
        "average_outside": is_out_of_range("avg_price"),
        "crossed_offers": (col("best_bid") > ask) & (ask > 0),
        "activity_mismatch": (trades == 0) != (quantity == 0),
    }
    violations = [when(rule, name) for name, rule in rules.items()]
    return quotes.filter(coalesce(*violations).isNotNull()).select(
        "line_id",
        "ticker",
        "trade_date",
        array_compact(array(*violations)).alias("problems"),
    )
