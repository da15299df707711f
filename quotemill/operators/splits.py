"""Detect stock splits in daily returns and compute split-adjusted prices and returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    product,
    when,
    year,
)

from quotemill.functions.numbers import to_cents, pct_change
from quotemill.layout import OPTION_MARKETS
from quotemill.operators.daily import DAY_KEYS
from quotemill.operators.stats import YEAR_KEYS, with_trade_year

SPLIT_FIELDS = ("market_type", "distribution_no")


def _with_split_ratio(daily_returns: DataFrame) -> DataFrame:
    """Add ``kind`` and ``ratio``; the ratio is null on days without a suspected split."""
    prev_close_cents = to_cents(col("prev_close"))
    close_cents = to_cents(col("close"))
    max_close = greatest(prev_close_cents, close_cents)
    min_close = least(prev_close_cents, close_cents)
    is_suspected_split = (
        col("distribution_changed")
        & ~col("market_type").isin(*OPTION_MARKETS)
        & (min_close > 0)
        & (max_close * 10 >= min_close * 18)
    )
    rounded_ratio = call_function("div", max_close * 2 + min_close, min_close * 2)
    kind = when(close_cents < prev_close_cents, "split").otherwise("reverse_split")
    return daily_returns.withColumns(
        {"kind": kind, "ratio": when(is_suspected_split, rounded_ratio)}
    )


def _split_adjustment_factor() -> Column:
    """Return the multiplier for prices before a split, or null on days without a split."""
    return when(col("kind") == "split", 1.0 / col("ratio")).otherwise(col("ratio"))


def detect_suspected_splits(daily_returns: DataFrame) -> DataFrame:
    """Find days where the distribution changed and the price moved by a factor of 1.8 or more.

    Options are excluded because they can move that much without a corporate action.
    """
    return (
        _with_split_ratio(daily_returns)
        .filter(col("ratio").isNotNull())
        .select(*DAY_KEYS, "prev_date", "prev_close", "close", "kind", "ratio")
    )


def compute_split_adjusted_closes(daily_returns: DataFrame) -> DataFrame:
    """Back-adjust each close for all later suspected splits to the ticker's latest share basis."""
    later_days_window = (
        Window.partitionBy("ticker")
        .orderBy(desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    adjustment = coalesce(
        product(_split_adjustment_factor()).over(later_days_window), lit(1.0)
    )
    return (
        _with_split_ratio(daily_returns)
        .select(*DAY_KEYS, "close", adjustment.alias("adjustment"))
        .withColumn("adjusted_close", col("close") * col("adjustment"))
    )


def compute_split_adjusted_returns(daily_returns: DataFrame) -> DataFrame:
    """Compute each ticker's yearly return, both raw and adjusted for that year's suspected splits.

    Unadjusted, a 1-for-10 reverse split looks like a 900% gain, which would dominate a ranking.
    """
    is_same_year = year("prev_date") == col("trade_year")
    factor = when(is_same_year, _split_adjustment_factor())
    first_price = min_by("first_close", "trade_date")
    last_price = max_by("close", "trade_date")
    adjusted_first_price = first_price * coalesce(product(factor), lit(1.0))
    return (
        with_trade_year(_with_split_ratio(daily_returns))
        .groupBy(*YEAR_KEYS)
        .agg(
            count(factor).alias("split_count"),
            pct_change(first_price, last_price).alias("raw_return_pct"),
            pct_change(adjusted_first_price, last_price).alias("adjusted_return_pct"),
        )
    )
