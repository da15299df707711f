"""Jobs that build and rank tables of daily bars."""

from __future__ import annotations

from pyspark.sql import SparkSession

from quotemill.filesystem import join
from quotemill.jobs import Result, job
from quotemill.jobs.outputs import publish_ranking, read_quote_lines
from quotemill.operators.bars import (
    cross_period_returns,
    decode_bars,
    rounded_returns,
    usable_bars,
)
from quotemill.operators.ranking import DIRECTIONS, top, rank_top_by_direction
from quotemill.operators.reports import render_table_report
from quotemill.operators.stats import YEAR_KEYS, with_trade_year
from quotemill.sinks.files import with_text_dates, write_parquet
from quotemill.sources.bars import (
    parse_bar_csv,
    read_bars,
    read_csv_lines,
    rename_to_stored_columns,
)
from quotemill.sources.landing import read_landing
from quotemill.sources.lines import read_parquet_lines
from quotemill.sources.quote_files import file_kind


@job
def archives_to_bars(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    strict_dates: bool = False,
    packed: bool = False,
) -> Result:
    """Convert ZIP archives of quotes to a ``bars`` table with string dates, partitioned by year.

    Bars without a valid date go to the null partition, or fail the job if ``strict_dates`` is set.
    """
    archives = read_landing(spark, input_path, packed).filter(file_kind() == "zip")
    bars = with_trade_year(
        decode_bars(read_quote_lines(archives, output_dir), strict_dates)
    )
    output_df = rename_to_stored_columns(with_text_dates(bars))
    written_df = write_parquet(output_df, join(output_dir, "bars"), ["trade_year"])
    return Result(written_df.drop("trade_year"))


@job
def bar_csv_to_parquet(
    spark: SparkSession, input_path: str, output_dir: str, *, packed: bool = False
) -> Result:
    """Convert CSV files of bars with prices in cents to a typed ``bars`` Parquet table."""
    lines = (read_parquet_lines if packed else read_csv_lines)(spark, input_path)
    return Result(write_parquet(parse_bar_csv(lines), join(output_dir, "bars")))


def _rank_bars(
    spark: SparkSession,
    input_path: str,
    output_dir: str | None,
    top_n: int,
    descending: bool,
) -> Result:
    returns = rounded_returns(
        with_trade_year(usable_bars(read_bars(spark, input_path))), YEAR_KEYS
    )
    title = f"The {top_n} {'highest' if descending else 'lowest'} returns of each year, unscreened"
    return publish_ranking(
        top(returns, top_n, within=["trade_year"], descending=descending),
        lambda df: render_table_report(df, title, ["trade_year", "rank"]),
        output_dir,
        ["trade_year"],
    )


@job
def top_returns(
    spark: SparkSession,
    input_path: str,
    *,
    output_dir: str | None = None,
    top_n: int = 10,
) -> Result:
    """List each year's highest rounded returns in a table of bars."""
    return _rank_bars(spark, input_path, output_dir, top_n, descending=True)


@job
def bottom_returns(
    spark: SparkSession,
    input_path: str,
    *,
    output_dir: str | None = None,
    top_n: int = 10,
) -> Result:
    """List each year's lowest rounded returns in a table of bars."""
    return _rank_bars(spark, input_path, output_dir, top_n, descending=False)


@job
def cross_year_ranking(
    spark: SparkSession,
    input_a: str,
    input_b: str,
    *,
    output_dir: str | None = None,
    year_a: int | None = None,
    year_b: int | None = None,
    top_n: int = 10,
    direction: str = "desc",
    prices: str = "extremes",
) -> Result:
    """Rank price changes between two tables of bars; ``direction`` is 'desc', 'asc' or 'both'.

    If ``prices`` is 'extremes', compare the first period's highest close with the second period's
    lowest. If it is 'boundary', compare the first period's last close with the second's first.
    """
    bars_a = usable_bars(read_bars(spark, input_a, year_a))
    bars_b = usable_bars(read_bars(spark, input_b, year_b))
    directions = DIRECTIONS if direction == "both" else [direction]
    title = f"Change from period a to period b on {prices} prices, {top_n} rows per direction"
    return publish_ranking(
        rank_top_by_direction(
            cross_period_returns(bars_a, bars_b, prices), top_n, directions=directions
        ),
        lambda df: render_table_report(df, title, ["direction", "rank"]),
        output_dir,
        ["direction"],
    )
