"""Queries that build, rank and aggregate daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs import bars as jobs
from quotemill.operators import bars
from quotemill.plans import inputs
from quotemill.plans.inputs import PREVIOUS_YEAR, YEAR
from quotemill.sources.tables import table_path
from quotemill.workspace import get_output_folder


def archives_to_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the quotes in all ZIP archives to yearly bar tables with string dates."""
    input_path = table_path(data_dir, "quote_files")
    output_dir = get_output_folder(spark, "archive-bars")
    return jobs.archives_to_bars(spark, input_path, output_dir, packed=True).rows


def bar_csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert CSV bars with prices in cents to a typed Parquet table."""
    input_path = table_path(data_dir, "bar_csv_lines")
    output_dir = get_output_folder(spark, "csv-bars")
    return jobs.bar_csv_to_parquet(spark, input_path, output_dir, packed=True).rows


def top_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's ten highest rounded returns from the stored bars."""
    input_path = table_path(data_dir, "daily_bars")
    output_dir = get_output_folder(spark, "top-bars")
    return jobs.top_returns(spark, input_path, output_dir=output_dir).rows


def bottom_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's ten lowest rounded returns from the stored bars."""
    input_path = table_path(data_dir, "daily_bars")
    output_dir = get_output_folder(spark, "bottom-bars")
    return jobs.bottom_returns(spark, input_path, output_dir=output_dir).rows


def cross_year_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top and bottom ten returns from one year's highest close to the next's lowest."""
    input_path = table_path(data_dir, "daily_bars")
    output_dir = get_output_folder(spark, "cross-year")
    return jobs.cross_year_ranking(
        spark,
        input_path,
        input_path,
        output_dir=output_dir,
        year_a=PREVIOUS_YEAR,
        year_b=YEAR,
        direction="both",
    ).rows


def cross_year_boundary_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's return across the year boundary and its highest-to-lowest return."""
    bars_a, bars_b = inputs.load_bars_for_both_years(spark, data_dir)
    extremes_return = bars.boundary_return("extremes").alias("extremes_return_pct")
    return bars.cross_period_returns(bars_a, bars_b, "boundary", extremes_return)


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into one bar per ticker and month."""
    return bars.monthly_bars(bars.usable_bars(inputs.bars(spark, data_dir)))
