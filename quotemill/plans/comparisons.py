"""Year-over-year and quarter-over-quarter comparisons."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs import comparisons as jobs
from quotemill.operators.compare import churn, compare_quarters
from quotemill.operators.screens import COMPARABLE
from quotemill.plans import inputs
from quotemill.plans.inputs import PREVIOUS_YEAR, YEAR, get_quote_lines_path
from quotemill.sources.tables import table_path
from quotemill.workspace import get_output_folder


def compare_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quote files and compare each screened ticker's statistics year over year."""
    files_path = table_path(data_dir, "quote_files")
    return jobs.compare_years(
        spark,
        files_path,
        files_path,
        get_output_folder(spark, "comparison"),
        label_a=str(PREVIOUS_YEAR),
        label_b=str(YEAR),
        year_a=PREVIOUS_YEAR,
        year_b=YEAR,
        packed=True,
    ).rows


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 tickers with the largest absolute year-over-year change in return."""
    output_dir = get_output_folder(spark, "movers")
    return jobs.top_movers(
        spark, get_quote_lines_path(data_dir), output_dir, PREVIOUS_YEAR, YEAR
    ).rows


def quarter_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly changes in return, volume and trading days per screened ticker."""
    return compare_quarters(
        inputs.quotes(spark, data_dir), replace(COMPARABLE, min_days=2)
    ).select(
        "quarter_start",
        "ticker",
        "present_in_a",
        "present_in_b",
        "delta_return",
        "delta_volume",
        "delta_days",
    )


def ticker_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickers by their status (absent, screened out or passed) in each of the two years."""
    return churn(
        inputs.load_stats_for_both_years(spark, data_dir),
        PREVIOUS_YEAR,
        YEAR,
        COMPARABLE,
    )
