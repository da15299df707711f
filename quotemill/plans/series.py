"""Daily time series, market aggregates and return diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.layout import CASH_MARKET, OPTION_MARKETS
from quotemill.operators import as_of, daily, markets, peers, splits
from quotemill.operators.decode import (
    ACTIVITY_FIELDS,
    CORE_FIELDS,
    filter_markets,
    usable_quotes,
)
from quotemill.operators.lineage import lineage_returns
from quotemill.operators.outliers import detect_return_outliers
from quotemill.operators.screens import LIQUID
from quotemill.plans import inputs


def _load_daily_returns(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return daily.daily_returns(inputs.quotes(spark, data_dir, fields))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the close, volume and return per ticker and day."""
    return _load_daily_returns(
        spark, data_dir, "market_type", "distribution_no", "quantity"
    ).select(
        *daily.DAY_KEYS,
        "market_type",
        "distribution_no",
        "close",
        "volume",
        "prev_date",
        "prev_close",
        "return_pct",
    )


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact liquidity totals by year, market and issuer, with subtotals."""
    fields = ["issuer_name", *markets.TOTAL_FIELDS]
    return markets.compute_turnover_rollup(inputs.quotes(spark, data_dir, fields))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining tickers per day and market to identify market-wide moves."""
    return markets.compute_market_breadth(
        _load_daily_returns(spark, data_dir, "market_type")
    )


def return_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute diagnostic metrics for validating each liquid ticker's yearly return."""
    returns_df = _load_daily_returns(
        spark, data_dir, "distribution_no", *ACTIVITY_FIELDS
    )
    return daily.return_diagnostics(returns_df, LIQUID)


def suspected_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price jumps that suggest a stock split or reverse split."""
    return splits.detect_suspected_splits(
        _load_daily_returns(spark, data_dir, *splits.SPLIT_FIELDS)
    )


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute split-adjusted daily closes on the latest share basis."""
    return splits.compute_split_adjusted_closes(
        _load_daily_returns(spark, data_dir, *splits.SPLIT_FIELDS)
    )


def split_adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw and adjusted yearly returns to find top returns caused by suspected splits."""
    return splits.compute_split_adjusted_returns(
        _load_daily_returns(spark, data_dir, *splits.SPLIT_FIELDS)
    )


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of five or more consecutive sessions in which a ticker did not trade."""
    return daily.trading_gaps(
        daily.day_summaries(inputs.quotes(spark, data_dir, CORE_FIELDS))
    )


def ticker_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility and maximum drawdown per ticker and year."""
    return daily.year_risk(_load_daily_returns(spark, data_dir))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five peers with the most correlated daily returns for each stock and year."""
    return peers.find_correlated_peers(
        _load_daily_returns(spark, data_dir, "market_type")
    )


def option_underlying_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each option's return with that of its underlying stock over the same period."""
    lines_df = inputs.lines(spark, data_dir)
    return as_of.option_underlying_returns(
        usable_quotes(filter_markets(lines_df, *OPTION_MARKETS), ["isin", "expiry"]),
        usable_quotes(filter_markets(lines_df, CASH_MARKET), ["isin"]),
    )


def ticker_lineage_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's return across all of its ticker and ISIN changes."""
    cash_lines_df = filter_markets(inputs.lines(spark, data_dir), CASH_MARKET)
    return lineage_returns(usable_quotes(cash_lines_df, ["isin"]))


def clipped_return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily return outliers per ticker using iterative three-sigma clipping."""
    return detect_return_outliers(_load_daily_returns(spark, data_dir))
