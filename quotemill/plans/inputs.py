"""Reporting periods and input loaders shared by the predefined queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.bars import usable_bars
from quotemill.operators.decode import ACTIVITY_FIELDS, usable_quotes
from quotemill.operators.stats import compute_stats_for_year, compute_yearly_stats
from quotemill.sources.bars import read_bars
from quotemill.sources.lines import read_parquet_lines
from quotemill.sources.tables import read_table, table_path
from quotemill.sources.watchlists import parse_documents

PREVIOUS_YEAR = 2024
YEAR = 2025
SECOND_LOAD_FROM = date(2025, 7, 1)


def get_quote_lines_path(data_dir: str) -> str:
    """Return the path to the raw quote lines table."""
    return table_path(data_dir, "quote_lines")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw quote lines."""
    return read_parquet_lines(spark, get_quote_lines_path(data_dir))


def quotes(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = ACTIVITY_FIELDS
) -> DataFrame:
    """Load valid quotes with ticker, date, close and ``fields``."""
    return usable_quotes(lines(spark, data_dir), fields)


def stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per year and ticker."""
    return compute_yearly_stats(quotes(spark, data_dir))


def load_stats_for_both_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for ``PREVIOUS_YEAR`` and ``YEAR``, decoding only those years."""
    return compute_yearly_stats(
        usable_quotes(lines(spark, data_dir), years=[PREVIOUS_YEAR, YEAR])
    )


def load_stats_for_year(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """Compute summary statistics per ticker for ``year``, decoding only that year."""
    return compute_stats_for_year(
        usable_quotes(lines(spark, data_dir), years=[year]), year
    )


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored daily bars."""
    return read_bars(spark, table_path(data_dir, "daily_bars"))


def load_bars_for_both_years(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load valid bars for ``PREVIOUS_YEAR`` and ``YEAR`` as two DataFrames, in that order."""
    path = table_path(data_dir, "daily_bars")
    return [usable_bars(read_bars(spark, path, year)) for year in (PREVIOUS_YEAR, YEAR)]


def lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the saved watchlists."""
    return parse_documents(read_table(spark, data_dir, "watchlist_docs"))
