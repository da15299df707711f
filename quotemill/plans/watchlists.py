"""Plans for editing watchlists and joining them with market data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs import watchlists as jobs
from quotemill.operators import watchlist_returns as returns
from quotemill.operators.decode import CORE_FIELDS
from quotemill.operators.watchlists import (
    get_actionable_requests,
    compute_membership_intervals,
)
from quotemill.plans import inputs
from quotemill.plans.inputs import PREVIOUS_YEAR, YEAR, get_quote_lines_path
from quotemill.sources.tables import read_table, table_path
from quotemill.sources.watchlists import explode_tickers
from quotemill.workspace import get_output_folder


def _get_edit_paths(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    watchlists_path, requests_path = (
        table_path(data_dir, f"watchlist_{name}") for name in ("docs", "requests")
    )
    return watchlists_path, requests_path, get_output_folder(spark, "watchlists")


def watchlist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved watchlist's tickers in insertion order and report malformed documents."""
    watchlists_path, _, output_dir = _get_edit_paths(spark, data_dir)
    return jobs.watchlist_entries(spark, watchlists_path, output_dir).rows


def watchlist_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply add requests and return each request's status and ticker position."""
    return jobs.watchlist_add(spark, *_get_edit_paths(spark, data_dir)).rows


def watchlist_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply remove requests and return each request's status and former ticker position."""
    return jobs.watchlist_remove(spark, *_get_edit_paths(spark, data_dir)).rows


def watchlist_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all requests and return each updated watchlist with counts by outcome."""
    return jobs.watchlist_update(spark, *_get_edit_paths(spark, data_dir)).rows


def watchlist_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update renamed shares to their current tickers, then save and return all watchlists."""
    watchlists_path, _, output_dir = _get_edit_paths(spark, data_dir)
    return jobs.watchlist_refresh(
        spark, watchlists_path, get_quote_lines_path(data_dir), output_dir
    ).rows


def watchlist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute membership intervals for each (watchlist, ticker) pair."""
    requests = get_actionable_requests(
        read_table(spark, data_dir, "watchlist_requests")
    )
    return compute_membership_intervals(
        explode_tickers(inputs.lists(spark, data_dir)), requests
    )


def watchlist_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved watchlist's mean return and best and worst ticker for both years."""
    watchlists = inputs.lists(spark, data_dir)
    stats = inputs.load_stats_for_both_years(spark, data_dir)
    return returns.compute_watchlist_returns(watchlists, stats, [PREVIOUS_YEAR, YEAR])


def watchlist_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return ranking and year-over-year comparison reports for each saved watchlist."""
    watchlists_path, _, output_dir = _get_edit_paths(spark, data_dir)
    lines_path = get_quote_lines_path(data_dir)
    return jobs.watchlist_reports(
        spark, watchlists_path, lines_path, output_dir, PREVIOUS_YEAR, YEAR
    ).rows


def watchlist_return_since_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each add request's ticker return from the request date to the latest close."""
    add_requests = get_actionable_requests(
        read_table(spark, data_dir, "watchlist_requests"), ["add"]
    )
    return returns.compute_returns_since_request(
        add_requests, inputs.quotes(spark, data_dir, CORE_FIELDS)
    )


def most_watched_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top twenty tickers by watchlist count, with yearly return and a liquidity flag."""
    stats = inputs.load_stats_for_year(spark, data_dir, YEAR)
    return returns.rank_most_watched(inputs.lists(spark, data_dir), stats)
