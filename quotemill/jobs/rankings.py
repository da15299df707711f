"""Jobs that rank tickers by return. Quote tables may contain raw lines or decoded quotes."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat, format_string, lit

from quotemill.filesystem import join
from quotemill.functions.aggregates import collect_ordered_list
from quotemill.jobs import Result, job
from quotemill.jobs.outputs import publish_ranking
from quotemill.operators.any_schema import find_price_columns, table_returns
from quotemill.operators.backtest import monthly_holdings, portfolio_results
from quotemill.operators.decode import get_years_to_read, usable_quotes
from quotemill.operators.quality import count_record_types
from quotemill.operators.ranking import rank_all, top
from quotemill.operators.reports import (
    render_ranking_report,
    render_reports_by_screen,
    with_header_note,
)
from quotemill.operators.screens import ACTIVE, LIQUID, UNSCREENED, Screen, screened_top
from quotemill.operators.stats import (
    compute_monthly_stats,
    compute_stats_for_year,
    compute_yearly_stats,
)
from quotemill.sinks.files import write_csv, write_parquet, write_reports
from quotemill.sources.lines import read_parquet_lines
from quotemill.sources.quotes import read_valid_quotes
from quotemill.sources.tables import read_parquet, with_source_order
from quotemill.workspace import checkpoint

log = logging.getLogger(__name__)


def _publish_top_ranking(
    stats: DataFrame, screen: Screen, top_n: int, output_dir: str | None
) -> Result:
    ranked = screened_top(stats, screen, top_n)
    return publish_ranking(
        ranked, lambda df: render_ranking_report(df, screen), output_dir
    )


@job
def screened_top_returns(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    year: int | None = None,
    min_first_price: float = LIQUID.min_first_price,
    min_days: int = LIQUID.min_days,
    min_volume: float = LIQUID.min_volume,
    top_n: int = 10,
    line_column: str | None = None,
) -> Result:
    """Rank the liquid tickers in a quote table, and write a CSV and a report."""
    screen = Screen(min_first_price, min_days, min_volume, LIQUID.positive)
    quotes = read_valid_quotes(
        spark, input_path, years=get_years_to_read(year), line_column=line_column
    )
    return _publish_top_ranking(
        compute_stats_for_year(quotes, year), screen, top_n, output_dir
    )


@job
def active_top_returns(
    spark: SparkSession,
    input_path: str,
    *,
    output_dir: str | None = None,
    year: int | None = None,
    min_days: int = ACTIVE.min_days,
    min_volume: float = ACTIVE.min_volume,
    top_n: int = 10,
    line_column: str | None = None,
) -> Result:
    """Rank the actively traded tickers in a quote table, including penny stocks."""
    screen = replace(ACTIVE, min_days=min_days, min_volume=min_volume)
    quotes = read_valid_quotes(
        spark, input_path, years=get_years_to_read(year), line_column=line_column
    )
    return _publish_top_ranking(
        compute_stats_for_year(quotes, year), screen, top_n, output_dir
    )


@job
def rank_all_returns(
    spark: SparkSession,
    input_path: str,
    *,
    output_dir: str | None = None,
    year: int | None = None,
    preview: int = 20,
    line_column: str | None = None,
) -> Result:
    """Rank every ticker in a raw-line Parquet table, unscreened, and export the ranking as CSV.

    The report shows the top ``preview`` rows, with line counts per record type in its header.
    These counts are also written to ``record_types``.
    """
    lines = read_parquet_lines(spark, input_path, line_column)
    stats = compute_stats_for_year(
        usable_quotes(lines, years=get_years_to_read(year)), year
    )
    ranked = checkpoint(rank_all(stats.select("ticker", "return_pct")))
    type_counts = checkpoint(count_record_types(lines.select("line")))
    # Record types are two characters long, which bounds the size of the collected list.
    count_labels = collect_ordered_list(
        format_string("'%s': %d", "record_type", "line_count"), "record_type"
    )
    header_note = concat(lit("Lines per record type: "), array_join(count_labels, ", "))
    report = render_ranking_report(ranked.filter(col("rank") <= preview), UNSCREENED)
    report = with_header_note(report, type_counts.agg(header_note).scalar())
    if output_dir is not None:
        write_csv(ranked, join(output_dir, "ranking"))
        write_csv(type_counts, join(output_dir, "record_types"))
        write_reports(report, join(output_dir, "report"))
    return Result(ranked, report)


@job
def yearly_top_returns(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    min_first_price: float = LIQUID.min_first_price,
    min_days: int = LIQUID.min_days,
    min_volume: float = LIQUID.min_volume,
    top_n: int = 10,
) -> Result:
    """Rank each year's liquid tickers in a quote table, and write one report per year."""
    screen = Screen(min_first_price, min_days, min_volume, LIQUID.positive)
    group_cols = ["trade_year"]
    stats = compute_yearly_stats(read_valid_quotes(spark, input_path))
    ranked = screened_top(stats, screen, top_n, group_cols)
    return publish_ranking(
        ranked,
        lambda df: render_ranking_report(df, screen, group_cols),
        output_dir,
        group_cols,
    )


@job
def ranking_backtest(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    min_first_price: float = LIQUID.min_first_price,
    min_days: int = 2,
    min_volume: float = LIQUID.min_volume,
    top_n: int = 10,
) -> Result:
    """Backtest holding each month's best, worst and all liquid tickers through the next month.

    Writes all ``holdings`` as Parquet and the three portfolios' monthly ``results`` as CSV.
    """
    screen = Screen(min_first_price, min_days, min_volume, LIQUID.positive)
    stats = checkpoint(compute_monthly_stats(read_valid_quotes(spark, input_path)))
    holdings = write_parquet(
        monthly_holdings(stats, screen, top_n), join(output_dir, "holdings")
    )
    results = portfolio_results(holdings).repartition(1)
    results = checkpoint(results.sortWithinPartitions("month_start", "portfolio"))
    write_csv(results, join(output_dir, "results"))
    return Result(results)


@job
def ranking_reports(
    spark: SparkSession, input_path: str, output_dir: str, *, top_n: int = 10
) -> Result:
    """Write one ranking report per year and screen (``none``, ``active`` and ``liquid``)."""
    stats = compute_yearly_stats(read_valid_quotes(spark, input_path))
    screens = {"none": UNSCREENED, "active": ACTIVE, "liquid": LIQUID}
    reports = checkpoint(render_reports_by_screen(stats, screens, top_n))
    write_reports(reports, join(output_dir, "reports"), ["trade_year", "screen"])
    return Result(reports, reports)


@job
def any_schema_top_returns(
    spark: SparkSession,
    input_path: str,
    *,
    output_dir: str | None = None,
    top_n: int = 10,
    ticker_column: str | None = None,
    price_column: str | None = None,
    date_column: str | None = None,
    order_column: str | None = None,
) -> Result:
    """Rank the tickers in any Parquet price table, inferring column roles from column names.

    Ties on date are broken by ``order_column``, or by source file order if it is not set.
    """
    prices = read_parquet(spark, input_path)
    columns = find_price_columns(prices, ticker_column, price_column, date_column)
    log.info("Column roles in %s: %s", input_path, columns)
    if order_column is None:
        order_column = "_source_order"
        prices = with_source_order(prices, order_column)
    roles = ", ".join(f"{role}={name}" for role, name in columns._asdict().items())
    return publish_ranking(
        top(table_returns(prices, columns, order_column), top_n),
        lambda df: with_header_note(
            render_ranking_report(df, UNSCREENED), f"Columns: {roles}"
        ),
        output_dir,
    )
