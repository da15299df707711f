"""Daily time series per ticker, and the diagnostics derived from them.

Quotes are aggregated to one row per ticker and day before any window function runs. This bounds
each window partition by the number of calendar days, however many quotes a ticker has.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    dayofyear,
    first,
    lag,
    last,
    lead,
    lit,
    max_by,
    median,
    min_by,
    row_number,
    stddev_samp,
    struct,
    unix_date,
    when,
    year,
)

from quotemill.functions.aggregates import (
    day_bitmap,
    day_bitmap_count,
    day_bitmap_union,
    total,
    sum_partial_totals,
)
from quotemill.functions.numbers import pct_change
from quotemill.functions.text import pack_code, unpack_code
from quotemill.operators.screens import Screen
from quotemill.operators.stats import YEAR_KEYS, with_trade_year
from quotemill.workspace import checkpoint

DAY_KEYS = ("ticker", "trade_date")


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by trade date."""
    return Window.partitionBy("ticker").orderBy("trade_date")


@cache
def _last_market_type() -> Column:
    # Aggregating the string directly would force a sort aggregate over every quote.
    last_code = max_by(pack_code(col("market_type")), "line_id")
    return unpack_code(last_code).alias("market_type")


def day_summaries(quotes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate usable quotes to one row per ticker and day.

    ``first_close`` and ``close`` come from the day's first and last quote. If present in the
    input, ``market_type`` and ``distribution_no`` come from the last quote, and ``trades`` and
    ``quantity`` are summed to ``trades`` and ``volume``.
    """
    optional_aggs = {
        "market_type": _last_market_type(),
        "distribution_no": max_by("distribution_no", "line_id").alias(
            "distribution_no"
        ),
        "trades": total("trades").alias("trades"),
        "quantity": total("quantity").alias("volume"),
    }
    return quotes.groupBy(*DAY_KEYS).agg(
        min_by("close", "line_id").alias("first_close"),
        max_by("close", "line_id").alias("close"),
        *(
            aggregate
            for name, aggregate in optional_aggs.items()
            if name in quotes.columns
        ),
        *extra_aggs,
    )


def daily_returns(quotes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Extend :func:`day_summaries` with the return since the ticker's prior row, across any gap.

    Adds ``prev_date``, ``prev_close`` and ``return_pct``. If the input has distribution numbers,
    ``distribution_changed`` flags a dividend or split between the two rows, or is null if unknown.
    """
    daily = day_summaries(quotes, *extra_aggs)
    date_window = ticker_window()
    lag_cols = {
        "prev_date": lag("trade_date").over(date_window),
        "prev_close": lag("close").over(date_window),
    }
    if "distribution_no" in daily.columns:
        prev_distribution_no = lag("distribution_no").over(date_window)
        lag_cols["distribution_changed"] = (
            col("distribution_no") != prev_distribution_no
        )
    return_pct = pct_change(col("prev_close"), col("close"))
    return daily.withColumns(lag_cols).withColumn("return_pct", return_pct)


def rolling_stats(daily: DataFrame, window_days: int = 90) -> DataFrame:
    """Compute the six statistics per daily summary over trailing ``window_days`` calendar days."""
    if window_days < 1:
        raise ValueError(f"A window needs at least one day, not {window_days}")
    # Spark recomputes a sliding frame for every row. Subtracting two cumulative sums gives the
    # same result at a cost that is independent of the window length.
    date_window = Window.partitionBy("ticker").orderBy("_day")
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expired_window = date_window.rangeBetween(Window.unboundedPreceding, -window_days)

    def rolling_sum(value: Column) -> Column:
        expired_sum = coalesce(F.sum(value).over(expired_window), lit(0))
        return (F.sum(value).over(running_window) - expired_sum).try_cast("long")

    first_price = coalesce(
        last("_next_close").over(expired_window),
        first("first_close").over(running_window),
    )
    return (
        daily.withColumn("_day", unix_date("trade_date"))
        .withColumn("_next_close", lead("first_close").over(date_window))
        .select(
            *DAY_KEYS,
            first_price.alias("first_price"),
            col("close").alias("last_price"),
            rolling_sum(lit(1)).alias("days_count"),
            rolling_sum(col("trades")).alias("total_trades"),
            when(
                rolling_sum(col("volume").isNull().cast("int")) == 0,
                rolling_sum(col("volume").cast("decimal(19,0)")),
            ).alias("total_volume"),
        )
        .withColumn("return_pct", pct_change(col("first_price"), col("last_price")))
    )


def return_diagnostics(daily: DataFrame, screen: Screen) -> DataFrame:
    """Compute metrics for validating the yearly return of each ticker that passes ``screen``.

    The metrics are the share of sessions traded, median volume, largest one-day move and number
    of dividends or splits. Changes across a year boundary are excluded.
    """
    is_same_year = year("prev_date") == col("trade_year")
    move = struct((-F.abs("return_pct")).alias("smallness"), "trade_date", "return_pct")
    yearly = checkpoint(
        with_trade_year(daily)
        .withColumn("_day", dayofyear("trade_date"))
        .groupBy(*YEAR_KEYS)
        .agg(
            min_by("first_close", "trade_date").alias("first_price"),
            max_by("close", "trade_date").alias("last_price"),
            count("*").alias("days_count"),
            sum_partial_totals("trades").alias("total_trades"),
            sum_partial_totals("volume").alias("total_volume"),
            day_bitmap("_day").alias("days"),
            median("volume").alias("median_volume"),
            F.min(when(is_same_year & col("return_pct").isNotNull(), move)).alias(
                "move"
            ),
            count_if(is_same_year & col("distribution_changed")).alias(
                "distribution_changes"
            ),
        )
    )
    # Safe to broadcast: one row per four-digit year.
    sessions = yearly.groupBy("trade_year").agg(
        day_bitmap_union("days").alias("sessions")
    )
    return (
        screen.apply(yearly)
        .join(broadcast(sessions), "trade_year")
        .select(
            *YEAR_KEYS,
            pct_change(col("first_price"), col("last_price")).alias("return_pct"),
            (col("days_count") / day_bitmap_count("sessions")).alias("session_share"),
            "median_volume",
            col("move.return_pct").alias("largest_move_pct"),
            col("move.trade_date").alias("largest_move_date"),
            "distribution_changes",
        )
    )


def trading_gaps(daily: DataFrame, min_sessions: int = 5) -> DataFrame:
    """Find gaps of at least ``min_sessions`` missed sessions between a ticker's trading days.

    A session is a date on which any ticker traded.
    """
    closes = checkpoint(daily.select(*DAY_KEYS, "close"))
    # Small enough for an unpartitioned window and a broadcast. One row per day is 36,525 rows for
    # a century, and under four million for all four-digit years.
    sessions = (
        closes.select("trade_date")
        .distinct()
        .withColumn(
            "session", row_number().over(Window.orderBy("trade_date")).cast("long")
        )
    )
    date_window = ticker_window()
    return (
        closes.join(broadcast(sessions), "trade_date")
        .select(
            "ticker",
            lag("trade_date").over(date_window).alias("prev_date"),
            "trade_date",
            (col("session") - lag("session").over(date_window) - 1).alias(
                "missed_sessions"
            ),
            pct_change(lag("close").over(date_window), col("close")).alias(
                "return_pct"
            ),
        )
        .filter(col("missed_sessions") >= min_sessions)
    )


def year_risk(daily: DataFrame) -> DataFrame:
    """Compute daily return volatility and maximum drawdown per year and ticker."""
    # Partitioning by ticker and year reuses the shuffle by ticker from computing daily returns.
    peak = F.max("close").over(
        Window.partitionBy("ticker", "trade_year").orderBy("trade_date")
    )
    trough = F.min(struct((-col("fall")).alias("shallowness"), "trade_date"))
    return (
        with_trade_year(daily.filter(col("close") > 0))
        .withColumn("peak", peak)
        .withColumn("fall", (col("peak") - col("close")) / col("peak") * 100.0)
        .groupBy(*YEAR_KEYS)
        .agg(
            count("return_pct").alias("return_count"),
            stddev_samp("return_pct").alias("volatility_pct"),
            F.max("fall").alias("max_drawdown_pct"),
            trough["trade_date"].alias("trough_date"),
        )
    )
