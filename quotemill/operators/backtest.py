"""Backtest the ranking by holding each month's top and bottom tickers through the next month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    product,
)

from quotemill.functions.numbers import pct_change
from quotemill.operators.ranking import rank_top_by_direction
from quotemill.operators.screens import Screen
from quotemill.operators.stats import MONTH_KEYS


def monthly_holdings(stats: DataFrame, screen: Screen, top_n: int) -> DataFrame:
    """Return the holdings of each month's portfolios, with their prices and returns.

    Of the monthly ``stats`` that pass ``screen``, 'desc' holds the ``top_n`` highest returns,
    'asc' the lowest and 'all' every ticker. A position is bought at its last price of the month
    and sold at its last price of the next, or at the entry price if it is ``unquoted`` that month.
    No portfolio is formed if the next month has no quotes. ``stats`` is read several times.
    """
    eligible = screen.apply(stats)
    ranked = rank_top_by_direction(eligible, top_n, within=["month_start"])
    holdings = (
        ranked.select(*MONTH_KEYS, "direction", "last_price")
        .union(eligible.select(*MONTH_KEYS, lit("all"), "last_price"))
        .toDF(*MONTH_KEYS, "portfolio", "bought")
    )
    next_prices = stats.select(add_months("month_start", -1), "ticker", "last_price")
    next_prices = next_prices.toDF(*MONTH_KEYS, "next_price")
    # Safe to broadcast: four-digit years span fewer than 120,000 months.
    valid_months = broadcast(next_prices.select("month_start").distinct())
    exit_price = coalesce("next_price", "bought")
    return (
        holdings.join(valid_months, "month_start", "left_semi")
        .join(next_prices, list(MONTH_KEYS), "left")
        .select(
            "month_start",
            "portfolio",
            "ticker",
            "bought",
            exit_price.alias("sold"),
            col("next_price").isNull().alias("unquoted"),
            pct_change(col("bought"), exit_price).alias("return_pct"),
        )
    )


def portfolio_results(holdings: DataFrame) -> DataFrame:
    """Compute each portfolio's equal-weighted monthly return and compounded ``growth`` to date."""
    monthly = holdings.groupBy("month_start", "portfolio").agg(
        count("*").alias("member_count"),
        count_if(col("return_pct") > 0).alias("winner_count"),
        count_if("unquoted").alias("unquoted_count"),
        avg("return_pct").alias("mean_return_pct"),
    )
    window = Window.partitionBy("portfolio").orderBy("month_start")
    return monthly.withColumn(
        "growth", product(1 + col("mean_return_pct") / 100).over(window)
    )
