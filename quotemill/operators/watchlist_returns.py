"""Join watchlists with market data to compute returns, reports and alerts.

Popular tickers appear on a large share of watchlists, which skews the join. Market data is
therefore pre-aggregated to one row per join key, and the lookup join splits hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    dayofyear,
    explode,
    lit,
    struct,
    when,
)

from quotemill.functions.aggregates import day_bitmap, day_bitmap_count
from quotemill.functions.dates import utc_date
from quotemill.functions.numbers import to_cents, pct_change
from quotemill.operators.as_of import closes_as_of
from quotemill.operators.compare import compare_years, movers
from quotemill.operators.joins import lookup_join
from quotemill.operators.ranking import top
from quotemill.operators.reports import (
    format_comparison_line,
    format_ranking_line,
    aggregate_report_body,
)
from quotemill.operators.screens import COMPARABLE, LIQUID, drop_non_finite
from quotemill.operators.stats import YEAR_KEYS, with_trade_year
from quotemill.operators.watchlists import MEMBERSHIP_KEYS
from quotemill.workspace import checkpoint


def holdings(watchlists: DataFrame) -> DataFrame:
    """Explode watchlists into one row per watchlist and distinct ticker."""
    return watchlists.select(
        "list_id", explode(array_distinct("tickers")).alias("ticker")
    )


def compute_watchlist_returns(
    watchlists: DataFrame, stats: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Compute each watchlist's mean return and best and worst ticker for each of ``years``."""
    return_pct = col("return_pct")

    def get_min_score_ticker(score: Column) -> Column:
        return F.min(
            when(return_pct.isNotNull(), struct(score.alias("score"), "ticker"))
        )["ticker"]

    yearly_holdings = holdings(watchlists).withColumn(
        "trade_year", explode(lit(list(years)))
    )
    return (
        lookup_join(yearly_holdings, stats, YEAR_KEYS, "left")
        .groupBy("list_id", "trade_year")
        .agg(
            count("*").alias("ticker_count"),
            count(return_pct).alias("priced_count"),
            avg(return_pct).alias("mean_return_pct"),
            get_min_score_ticker(-return_pct).alias("best_ticker"),
            get_min_score_ticker(return_pct).alias("worst_ticker"),
        )
    )


def rank_most_watched(
    watchlists: DataFrame, stats: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the most watched tickers, with return and liquidity from single-period ``stats``."""
    watchlist_counts = (
        holdings(watchlists).groupBy("ticker").agg(count("*").alias("list_count"))
    )
    enriched = watchlist_counts.join(stats, "ticker", "left").select(
        "ticker", "list_count", "return_pct", LIQUID.passes().alias("passes_liquid")
    )
    return top(enriched, top_n, "list_count")


def render_watchlist_reports(
    watchlists: DataFrame,
    stats: DataFrame,
    year_a: int,
    year_b: int,
    ranking_top_n: int = 10,
    comparison_top_n: int = 20,
) -> DataFrame:
    """Render each watchlist's ranking for ``year_b`` and its top movers since ``year_a``."""
    stats = checkpoint(stats)
    # Render lines before the join, so each ticker is formatted once rather than per watchlist.
    rankings = drop_non_finite(stats.filter(col("trade_year") == year_b)).select(
        "ticker", lit("ranking"), "return_pct", format_ranking_line()
    )
    comparisons = movers(compare_years(COMPARABLE.apply(stats), year_a, year_b)).select(
        "ticker", lit("comparison"), "abs_delta", format_comparison_line()
    )
    lines = rankings.union(comparisons).toDF("ticker", "report", "score", "text")
    top_n_by_report = {"ranking": ranking_top_n, "comparison": comparison_top_n}
    watchlist_lines = lookup_join(holdings(watchlists), lines, ["ticker"])
    ranked = top(
        watchlist_lines, max(top_n_by_report.values()), "score", ["list_id", "report"]
    )
    body_aggs = [
        aggregate_report_body(
            when((col("report") == name) & (col("rank") <= top_n), col("text"))
        ).alias(f"{name}_body")
        for name, top_n in top_n_by_report.items()
    ]
    all_watchlist_rows = ranked.unionByName(
        watchlists.select("list_id"), allowMissingColumns=True
    )
    return all_watchlist_rows.groupBy("list_id").agg(*body_aggs)


def compute_returns_since_request(requests: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each request's return from the close as of the request date to the latest close."""
    dated_requests = requests.withColumn("as_of", utc_date(col("requested_at")))
    closes = closes_as_of(quotes, dated_requests, "ticker")
    return lookup_join(dated_requests, closes, ["ticker", "as_of"], "left").select(
        "request_id",
        *MEMBERSHIP_KEYS,
        col("known_date").alias("entry_date"),
        col("known_close").alias("entry_price"),
        col("latest_close").alias("latest_price"),
        pct_change(col("known_close"), col("latest_close")).alias("return_pct"),
    )


def find_large_move_days(quotes: DataFrame, min_move_pct: int = 10) -> DataFrame:
    """Summarize days with an open-to-close move of at least ``min_move_pct`` per year and ticker.

    Suitable for streaming: duplicate quotes don't affect the result, and state per key is
    fixed-size.
    """
    open_cents = to_cents(col("open"))
    close_cents = to_cents(col("close"))
    is_large_move = F.abs(close_cents - open_cents) * 100 >= open_cents * min_move_pct
    return (
        with_trade_year(
            quotes.filter((open_cents > 0) & (close_cents > 0) & is_large_move)
        )
        .withColumn("_day", dayofyear("trade_date"))
        .groupBy(*YEAR_KEYS)
        .agg(
            day_bitmap("_day").alias("alert_days"),
            F.min("trade_date").alias("first_alert_date"),
            F.max("trade_date").alias("last_alert_date"),
        )
        .withColumn("alert_days", day_bitmap_count("alert_days"))
    )


def build_watchlist_alerts(
    watchlist_holdings: DataFrame, move_days: DataFrame
) -> DataFrame:
    """Build one alert per :func:`holdings` row whose ticker is in :func:`find_large_move_days`."""
    ticker_alerts = move_days.groupBy("ticker").agg(
        F.sum("alert_days").alias("alert_days"),
        F.min("first_alert_date").alias("first_alert_date"),
        F.max("last_alert_date").alias("last_alert_date"),
    )
    return lookup_join(watchlist_holdings, ticker_alerts, ["ticker"]).select(
        "list_id", *ticker_alerts.columns
    )
