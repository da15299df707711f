"""Resolve column roles and extract prices and returns from parsed files with differing headers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    format_string,
    get,
    posexplode,
    regexp_replace,
    struct,
    when,
)

from quotemill.functions.dates import parse_date
from quotemill.functions.numbers import parse_integer, parse_number
from quotemill.functions.text import null_if_empty
from quotemill.operators.any_schema import COLUMN_ALIASES, ordered_returns, role_index
from quotemill.sources.delimited import DelimitedTables, infer_value_type
from quotemill.workspace import checkpoint


def _with_column_indexes(files: DataFrame) -> DataFrame:
    """Filter to valid files and add the header index of each role's column."""
    indexes = {role: role_index(col("column_names"), role) for role in COLUMN_ALIASES}
    return files.filter(col("problem").isNull()).withColumns(indexes)


def _extract_role_values(tables: DelimitedTables, role_indexes: DataFrame) -> DataFrame:
    """Explode to one row per record, replacing each role's column index with its field value."""
    exploded_records = posexplode("records").alias("record_no", "record")
    values = {role: null_if_empty(get("record", col(role))) for role in COLUMN_ALIASES}
    return (
        tables.blocks_with(role_indexes)
        .select("*", exploded_records)
        .withColumns(values)
    )


def price_columns(files: DataFrame) -> DataFrame:
    """Return each valid file's ticker, price and date column names, plus a ``rankable`` flag."""
    name_cols = [
        get("column_names", col(role)).alias(f"{role}_column")
        for role in COLUMN_ALIASES
    ]
    is_rankable = col("ticker").isNotNull() & col("price").isNotNull()
    return _with_column_indexes(files).select(
        "file_id", *name_cols, is_rankable.alias("rankable")
    )


def compute_file_returns(tables: DelimitedTables) -> DataFrame:
    """Compute each ticker's return within each rankable file.

    Records are sorted by date with nulls last: numerically if the whole column is numeric, and
    lexicographically otherwise. Ties preserve file order.
    """
    role_indexes = _with_column_indexes(tables.files).select(
        *tables.keys, "block_count", *COLUMN_ALIASES
    )
    role_indexes = checkpoint(role_indexes).dropna(subset=["ticker", "price"])
    raw_date = col("date")
    date_type = col("date_kind")
    inferred_types = (
        _extract_role_values(tables, role_indexes)
        .groupBy(*tables.keys)
        .agg(infer_value_type(raw_date, parse_number(raw_date)).alias("date_kind"))
    )
    sort_key = struct(
        raw_date.isNull().alias("undated"),
        when(date_type == "integer", parse_integer(raw_date)).alias("integer"),
        when(date_type == "real", parse_number(raw_date)).alias("real"),
        when(date_type == "other", raw_date).alias("text"),
        "block_no",
        "record_no",
    )
    prices = (
        _extract_role_values(tables, role_indexes.join(inferred_types, tables.keys))
        .dropna(subset="ticker")
        .withColumns({"price": parse_number(col("price")), "place": sort_key})
    )
    return ordered_returns(prices, [*tables.keys, "ticker"])


def find_files_without_prices(files: DataFrame) -> DataFrame:
    """Return the files that :func:`parse_price_records` skips, with the reason in ``problem``."""
    column_names = col("column_names")
    missing_roles = concat_ws(
        " or ", *(when(role_index(column_names, r).isNull(), r) for r in COLUMN_ALIASES)
    )
    problem = coalesce(
        "problem",
        when(missing_roles != "", format_string("No %s column", missing_roles)),
    )
    return files.withColumn("problem", problem).dropna(subset="problem")


def parse_price_records(tables: DelimitedTables) -> DataFrame:
    """Parse files with ticker, date and price columns, setting ``reason`` on invalid records.

    A record requires a ticker, a valid ``yyyy-MM-dd`` or ``yyyyMMdd`` date, and a finite price.
    """
    role_indexes = _with_column_indexes(tables.files).select(
        *tables.keys, "block_count", *COLUMN_ALIASES
    )
    records = _extract_role_values(
        tables, checkpoint(role_indexes).dropna(subset=list(COLUMN_ALIASES))
    )
    compact_date = regexp_replace(
        "date", r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z", "$1$2$3"
    )
    parsed = records.select(
        *tables.keys,
        "block_no",
        "record_no",
        "record",
        "ticker",
        parse_date(compact_date).alias("trade_date"),
        parse_number(col("price")).alias("price"),
    )
    errors = (
        when(col(n).isNull(), f"No valid {n}")
        for n in ("ticker", "trade_date", "price")
    )
    return parsed.withColumn("reason", coalesce(*errors))


def deduplicate_prices(records: DataFrame, source_cols: Sequence[str]) -> DataFrame:
    """Keep the last price per ticker and date, ordered by ``source_cols``, then file position."""
    latest = F.max(struct(*source_cols, "block_no", "record_no", "price"))
    return records.groupBy("ticker", "trade_date").agg(
        latest["price"].alias("price"),
        count("*").alias("record_count"),
        *(latest[name].alias(name) for name in source_cols),
    )
