"""Market-level totals and breadth metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    when,
    year,
)

from quotemill.functions.aggregates import sum_money, total, sum_partial_totals
from quotemill.functions.dates import utc_date
from quotemill.operators.joins import lookup_join
from quotemill.operators.ordering import with_running_sums_and_lags

TOTAL_FIELDS = ("market_type", "trades", "quantity", "turnover")
MARKET_DAY_KEYS = ("trade_date", "market_type")


def _total_aggregates() -> list[Column]:
    return [
        total("trades").alias("total_trades"),
        total("quantity").alias("total_volume"),
        sum_money("turnover").alias("total_turnover"),
    ]


def daily_totals(quotes: DataFrame) -> DataFrame:
    """Total quotes, late quotes, trades, volume and turnover by day and market. Streaming-safe."""
    is_late = utc_date(col("received_at")) > col("trade_date")
    return quotes.groupBy(*MARKET_DAY_KEYS).agg(
        count("*").alias("quote_count"),
        count_if(is_late).alias("late_count"),
        *_total_aggregates(),
    )


def compute_turnover_rollup(quotes: DataFrame) -> DataFrame:
    """Compute exact totals by year, market and issuer (``level`` 3), rolled up to level 0."""
    keys = ["trade_year", "market_type", "issuer_name"]
    # Rollup replicates each input row per grouping set, so pre-aggregate by ticker first.
    ticker_totals = quotes.groupBy(
        year("trade_date").alias("trade_year"), *keys[1:], "ticker"
    ).agg(count("*").alias("quote_count"), *_total_aggregates())
    return (
        ticker_totals.rollup(*keys)
        .agg(
            (len(keys) - bit_count(grouping_id())).alias("level"),
            F.sum("quote_count").alias("quote_count"),
            count_distinct("ticker").alias("ticker_count"),
            sum_partial_totals("total_trades").alias("total_trades"),
            sum_partial_totals("total_volume").alias("total_volume"),
            sum_partial_totals("total_turnover").alias("total_turnover"),
        )
        .select(
            "level",
            *keys,
            "quote_count",
            "ticker_count",
            "total_trades",
            "total_volume",
            "total_turnover",
        )
    )


def compute_market_breadth(daily: DataFrame) -> DataFrame:
    """Compute daily advancers, decliners, exact median return and advance-decline line per market.

    Spark's built-in median collects all of a group's values in one task. To avoid that, the median
    is derived from cumulative counts of distinct returns, using a range-partitioned running sum.
    """
    return_pct = col("return_pct")
    ticker_count = col("tickers")
    non_null_count = when(return_pct.isNotNull(), ticker_count).otherwise(0)
    return_counts = daily.groupBy(*MARKET_DAY_KEYS, "return_pct").agg(
        count("*").alias("tickers")
    )
    cumulative_counts = with_running_sums_and_lags(
        return_counts, MARKET_DAY_KEYS, ["return_pct"], sums={"reached": non_null_count}
    )

    def count_tickers_if(condition: Column) -> Column:
        return F.sum(when(condition, ticker_count).otherwise(0))

    breadth_counts = cumulative_counts.groupBy(*MARKET_DAY_KEYS).agg(
        F.sum(ticker_count).alias("ticker_count"),
        count_tickers_if(return_pct > 0).alias("advancers"),
        count_tickers_if(return_pct < 0).alias("decliners"),
        count_tickers_if(return_pct == 0).alias("unchanged"),
    )
    midpoint = (col("advancers") + col("decliners") + col("unchanged")) / 2
    median_candidate = when(
        midpoint.between(col("reached") - non_null_count, col("reached")), return_pct
    )
    market_window = Window.partitionBy("market_type").orderBy("trade_date")
    return (
        lookup_join(cumulative_counts, breadth_counts, MARKET_DAY_KEYS)
        .groupBy(*breadth_counts.columns)
        .agg(avg(median_candidate).alias("median_return_pct"))
        .withColumn(
            "advance_line",
            F.sum(col("advancers") - col("decliners")).over(market_window),
        )
    )
