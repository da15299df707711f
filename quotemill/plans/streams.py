"""Run each streaming job over a full input table and return its final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.decode import ACTIVITY_FIELDS, CORE_FIELDS
from quotemill.plans.inputs import get_quote_lines_path
from quotemill.sources.tables import table_path
from quotemill.streaming import quotes, watchlists
from quotemill.workspace import get_output_folder


def stream_quote_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest quotes from all landed files, appending each exactly once."""
    input_path = table_path(data_dir, "quote_files")
    output_dir = get_output_folder(spark, "file-stream")
    ingested_quotes = quotes.stream_quote_files(
        spark, input_path, output_dir, packed=True
    ).rows
    return ingested_quotes.select("file_id", "line_no", *CORE_FIELDS, *ACTIVITY_FIELDS)


def stream_ticker_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's yearly statistics, updated with every micro-batch."""
    output_dir = get_output_folder(spark, "stats-stream")
    return quotes.stream_ticker_stats(
        spark, get_quote_lines_path(data_dir), output_dir
    ).rows


def stream_screened_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published top ten for each year."""
    output_dir = get_output_folder(spark, "top-stream")
    return quotes.stream_screened_top(
        spark, get_quote_lines_path(data_dir), output_dir
    ).rows


def stream_distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of usable quote lines."""
    output_dir = get_output_folder(spark, "distinct-stream")
    return quotes.stream_distinct_quotes(
        spark, get_quote_lines_path(data_dir), output_dir
    ).rows


def stream_daily_market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trading totals by day and market, including late-arriving quotes."""
    output_dir = get_output_folder(spark, "totals-stream")
    return quotes.stream_market_totals(
        spark, get_quote_lines_path(data_dir), output_dir
    ).rows


def stream_watchlist_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current membership of each (watchlist, ticker) pair seen in a request."""
    requests_path = table_path(data_dir, "watchlist_requests")
    output_dir = get_output_folder(spark, "list-stream")
    return watchlists.stream_watchlist_membership(spark, requests_path, output_dir).rows


def stream_watchlist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist's tickers that had an intraday move of at least 10%."""
    watchlists_path = table_path(data_dir, "watchlist_docs")
    output_dir = get_output_folder(spark, "alert-stream")
    return watchlists.stream_watchlist_alerts(
        spark, get_quote_lines_path(data_dir), watchlists_path, output_dir
    ).rows
