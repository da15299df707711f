"""Returns and aggregations over daily bars.

Bars have no source order, so ties on ticker and date are broken by close price. Results are
therefore deterministic regardless of row order or duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    min_by,
    sign,
    struct,
    trunc,
    when,
    year,
)

from quotemill.functions.numbers import finite, is_finite, pct_change
from quotemill.layout import BAR_PRICES
from quotemill.operators.decode import decode_quotes

PRICE_RULES = ("extremes", "boundary")


def decode_bars(lines: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Decode each quote line into a bar. Volume is the number of shares, not the turnover."""
    fields = ["trade_date", "bdi_code", "ticker", *BAR_PRICES]
    quotes = decode_quotes(lines, [*fields, "quantity"], strict_dates)
    return quotes.select(*fields, col("quantity").cast("double").alias("volume"))


def usable_bars(bars: DataFrame) -> DataFrame:
    """Filter to bars with a non-null ticker and date and a finite close."""
    return bars.filter(is_finite(col("close"))).dropna(subset=["ticker", "trade_date"])


def _bar_struct() -> Column:
    return struct("trade_date", "close")


def rounded_returns(bars: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Compute the first close, last close and return (two decimals) per group of usable bars."""
    first = F.min("first_bar")["close"]
    last = F.max("last_bar")["close"]
    return (
        _boundary_bar_candidates(bars, keys)
        .groupBy(*keys)
        .agg(
            first.alias("first_price"),
            last.alias("last_price"),
            F.round(pct_change(first, last), 2).alias("return_pct"),
        )
    )


def _boundary_bar_candidates(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-aggregate each group to a few candidates for its ``first_bar`` and ``last_bar``.

    Comparing structs forces a sort aggregate over every bar, while a long sort key allows a hash
    aggregate. Only the day of the year and the exact mantissa of the close are packed into the
    long, so year, sign and exponent are added to the grouping key.
    """
    exponent = "least(greatest(floor(log2(abs(close))), -1074), 1023)"
    mantissa = f"bigint(abs(close) / pow(2, _exponent) * {2**53}D) - {2**53}"
    sort_key = f"shiftleft(bigint(dayofyear(trade_date)), 54) + int(sign(close)) * ({mantissa})"
    agg_exprs = [
        struct(
            *(agg_fn(name, "_place").alias(name) for name in ("trade_date", "close"))
        ).alias(alias)
        for agg_fn, alias in ((min_by, "first_bar"), (max_by, "last_bar"))
    ]
    return (
        bars.withColumn("_exponent", expr(exponent))
        .withColumn("_place", expr(sort_key))
        .groupBy(*keys, year("trade_date"), sign("close"), "_exponent")
        .agg(*agg_exprs)
    )


def period_boundaries(bars_a: DataFrame, bars_b: DataFrame) -> DataFrame:
    """Summarise each ticker's usable bars at the end of period a and the start of period b.

    Returns the last date, last close and highest close of ``bars_a``, and the first date, first
    close and lowest close of ``bars_b``, for tickers present in both.
    """
    summary_a = bars_a.groupBy("ticker").agg(
        F.max("trade_date").alias("date_a"),
        F.max(_bar_struct())["close"].alias("boundary_a"),
        F.max("close").alias("extremes_a"),
    )
    summary_b = bars_b.groupBy("ticker").agg(
        F.min("trade_date").alias("date_b"),
        F.min(_bar_struct())["close"].alias("boundary_b"),
        F.min("close").alias("extremes_b"),
    )
    return summary_a.join(summary_b, "ticker")


def boundary_return(price_rule: str) -> Column:
    """Build the percentage return expression for a row of :func:`period_boundaries`.

    The 'extremes' rule gives the worst-case return, from the earlier period's highest close to the
    later period's lowest. 'boundary' uses the earlier period's last close and the later's first.
    """
    if price_rule not in PRICE_RULES:
        raise ValueError(f"prices must be one of {PRICE_RULES}, not {price_rule!r}")
    return pct_change(col(f"{price_rule}_a"), col(f"{price_rule}_b"))


def cross_period_returns(
    bars_a: DataFrame,
    bars_b: DataFrame,
    price_rule: str = "extremes",
    *extra_cols: Column,
) -> DataFrame:
    """Compute each ticker's :func:`boundary_return` from period a to b, with dates and prices."""
    return period_boundaries(bars_a, bars_b).select(
        "ticker",
        "date_a",
        col(f"{price_rule}_a").alias("price_a"),
        "date_b",
        col(f"{price_rule}_b").alias("price_b"),
        boundary_return(price_rule).alias("return_pct"),
        *extra_cols,
    )


def monthly_bars(bars: DataFrame) -> DataFrame:
    """Resample usable daily bars to one per ticker and month, ignoring NaN and infinities."""
    open_price = finite(col("open"))
    first_open = F.min(when(open_price.isNotNull(), struct("trade_date", "open")))[
        "open"
    ]
    day_bit = expr("shiftleft(1L, dayofmonth(trade_date))")
    return bars.groupBy(
        "ticker", trunc("trade_date", "month").alias("month_start")
    ).agg(
        first_open.alias("open"),
        F.max(finite(col("high"))).alias("high"),
        F.min(finite(col("low"))).alias("low"),
        F.max(_bar_struct())["close"].alias("close"),
        F.sum(coalesce(finite(col("volume")), lit(0.0))).alias("volume"),
        bit_count(bit_or(day_bit)).cast("long").alias("days_count"),
    )
