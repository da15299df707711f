"""Ticker statistics, screens and rankings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs import rankings as jobs
from quotemill.layout import PRICE_FIELDS
from quotemill.operators.as_of import year_to_date_stats
from quotemill.operators.daily import day_summaries, rolling_stats
from quotemill.operators.decode import ACTIVITY_FIELDS, decode_quotes, usable_quotes
from quotemill.operators.ranking import rank_top_by_direction
from quotemill.operators.screens import (
    LIQUID,
    screened_top,
    build_screen_result_columns,
)
from quotemill.operators.settings import sweep_settings
from quotemill.operators.stats import (
    YEAR_KEYS,
    compute_monthly_stats,
    compute_period_stats,
    with_trade_year,
    compute_yearly_returns_by_field,
)
from quotemill.plans import inputs
from quotemill.plans.inputs import YEAR, get_quote_lines_path
from quotemill.sources.tables import read_table, table_path
from quotemill.workspace import get_output_folder


def screened_top_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 10 liquid tickers by return in ``YEAR`` and write a table and a report."""
    output_dir = get_output_folder(spark, "screened-top")
    return jobs.screened_top_returns(
        spark, get_quote_lines_path(data_dir), output_dir, year=YEAR
    ).rows


def active_top_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 10 actively traded tickers by return in ``YEAR``, including penny stocks."""
    output_dir = get_output_folder(spark, "active-top")
    return jobs.active_top_returns(
        spark, get_quote_lines_path(data_dir), output_dir=output_dir, year=YEAR
    ).rows


def rank_all_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tickers by return in ``YEAR`` without screening and export the result as CSV."""
    output_dir = get_output_folder(spark, "all-returns")
    return jobs.rank_all_returns(
        spark, get_quote_lines_path(data_dir), output_dir=output_dir, year=YEAR
    ).rows


def any_schema_top_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 10 returns in the broker price table, resolving its columns by name."""
    input_path = table_path(data_dir, "broker_prices")
    output_dir = get_output_folder(spark, "broker-top")
    return jobs.any_schema_top_returns(
        spark, input_path, output_dir=output_dir, order_column="row_id"
    ).rows


def ranking_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one ranking report per year and screen."""
    return jobs.ranking_reports(
        spark, get_quote_lines_path(data_dir), get_output_folder(spark, "reports")
    ).rows


def ticker_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first and last price, trading days, trades, volume and return per ticker and year."""
    return inputs.stats(spark, data_dir)


def screen_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the screen results and failed checks per ticker and year."""
    return inputs.stats(spark, data_dir).select(
        *YEAR_KEYS, *build_screen_result_columns()
    )


def screen_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the screened ranking for each saved set of thresholds."""
    settings_df = read_table(spark, data_dir, "screen_settings")
    return sweep_settings(inputs.stats(spark, data_dir), settings_df, YEAR)


def returns_by_price_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly returns for each price field to cross-check the close-based return."""
    quotes_df = decode_quotes(
        inputs.lines(spark, data_dir), ["trade_date", "ticker", *PRICE_FIELDS]
    )
    return compute_yearly_returns_by_field(quotes_df, PRICE_FIELDS)


def monthly_top_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top and bottom 10 monthly returns of liquid tickers with 2 or more trading days."""
    stats_df = compute_monthly_stats(inputs.quotes(spark, data_dir))
    return rank_top_by_direction(
        replace(LIQUID, min_days=2).apply(stats_df), 10, within=["month_start"]
    )


def ranking_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest next-month returns for each month's top 10, bottom 10 and all liquid tickers."""
    return jobs.ranking_backtest(
        spark, get_quote_lines_path(data_dir), get_output_folder(spark, "backtest")
    ).rows


def top_returns_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 10 liquid tickers by return per year and market so options don't dominate."""
    quotes_df = inputs.quotes(spark, data_dir, ["market_type", *ACTIVITY_FIELDS])
    partition_cols = ["trade_year", "market_type"]
    stats_df = compute_period_stats(
        with_trade_year(quotes_df), [*partition_cols, "ticker"]
    )
    return screened_top(stats_df, LIQUID, within=partition_cols)


def top_returns_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 10 year-to-date returns at each month end, using only lines received by then."""
    quotes_df = usable_quotes(inputs.lines(spark, data_dir), years=[YEAR])
    return screened_top(year_to_date_stats(quotes_df, YEAR), LIQUID, within=["as_of"])


def rolling_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 90-day statistics per ticker and flag rows that pass the liquidity screen."""
    stats_df = rolling_stats(day_summaries(inputs.quotes(spark, data_dir)))
    return stats_df.withColumn("passes", LIQUID.passes())
