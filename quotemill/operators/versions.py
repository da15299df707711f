"""Deduplicate resent and corrected quotes, keeping the version with the highest ``line_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, min_by, struct

from quotemill.functions.aggregates import total, sum_partial_totals
from quotemill.functions.numbers import pct_change
from quotemill.operators.stats import YEAR_KEYS, with_trade_year

QUOTE_KEY = ("ticker", "trade_date", "market_type", "forward_term")


def get_latest_versions(quotes: DataFrame) -> DataFrame:
    """Return the latest version for each quote key, preserving all columns."""
    non_key_cols = [name for name in quotes.columns if name not in QUOTE_KEY]
    return (
        quotes.groupBy(*QUOTE_KEY)
        .agg(max_by(struct(*non_key_cols), "line_id").alias("latest"))
        .select(*QUOTE_KEY, "latest.*")
        .select(*quotes.columns)
    )


def newer_versions(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Return incoming quotes that have no stored version or are newer than the stored one.

    Only the key columns and ``line_id`` are read from ``stored``.
    """
    stored_versions = stored.select(*QUOTE_KEY, col("line_id").alias("_stored_line"))
    is_superseded = coalesce(col("_stored_line") >= col("line_id"), lit(False))
    return (
        arrived.join(stored_versions, list(QUOTE_KEY), "left")
        .filter(~is_superseded)
        .select(*arrived.columns)
    )


def compute_correction_impact(quotes: DataFrame) -> DataFrame:
    """Compare yearly volume and return with and without superseded quotes for affected tickers."""
    versions = quotes.groupBy(*QUOTE_KEY).agg(
        (count("*") - 1).alias("superseded"),
        total("quantity").alias("raw_volume"),
        F.min("line_id").alias("first_line"),
        min_by("close", "line_id").alias("first_close"),
        F.max("line_id").alias("line_id"),
        max_by("close", "line_id").alias("close"),
        max_by("quantity", "line_id").alias("quantity"),
    )
    original_quote = struct("trade_date", "first_line", "first_close")
    latest_quote = struct("trade_date", "line_id", "close")
    # A ticker's last quote is never superseded, so both returns end at the same price.
    last_price = F.max(latest_quote)["close"]
    return (
        with_trade_year(versions)
        .groupBy(*YEAR_KEYS)
        .agg(
            F.sum("superseded").alias("superseded_count"),
            sum_partial_totals("raw_volume").alias("raw_volume"),
            total("quantity").alias("net_volume"),
            pct_change(F.min(original_quote)["first_close"], last_price).alias(
                "raw_return_pct"
            ),
            pct_change(F.min(latest_quote)["close"], last_price).alias(
                "net_return_pct"
            ),
        )
        .filter(col("superseded_count") > 0)
    )
