"""Jobs that compare two periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.filesystem import join
from quotemill.jobs import Result, job
from quotemill.jobs.outputs import publish_ranking, report_unreadable
from quotemill.operators import compare
from quotemill.operators.decode import get_years_to_read, usable_quotes
from quotemill.operators.reports import format_comparison_line, render_comparison_report
from quotemill.operators.screens import COMPARABLE, Screen
from quotemill.operators.stats import compute_stats_for_year, compute_yearly_stats
from quotemill.sinks.files import write_csv
from quotemill.sources.landing import read_landing
from quotemill.sources.lines import with_line_id
from quotemill.sources.quote_files import UnpackResult, unpack_files
from quotemill.sources.quotes import read_valid_quotes
from quotemill.workspace import checkpoint


def _read_quotes(unpacked: UnpackResult) -> DataFrame:
    return usable_quotes(with_line_id(unpacked.lines))


@job
def compare_years(
    spark: SparkSession,
    input_a: str,
    input_b: str,
    output_dir: str,
    *,
    label_a: str = "a",
    label_b: str = "b",
    year_a: int | None = None,
    year_b: int | None = None,
    min_first_price: float = COMPARABLE.min_first_price,
    min_days: int = COMPARABLE.min_days,
    min_volume: float = COMPARABLE.min_volume,
    top_n: int = 20,
    packed: bool = False,
) -> Result:
    """Compare two sets of ZIP, Parquet or text quote files by ticker.

    Each input is filtered to its year, if one is given. Writes the ``comparison`` with the labels
    in its column names, the ``ranking`` of the top movers, and their ``report``.
    """
    rename_map = compare.build_rename_map(label_a, label_b)
    screen = Screen(min_first_price, min_days, min_volume)
    if input_a == input_b:
        unpacked_a = unpacked_b = unpack_files(
            read_landing(spark, input_a, packed), get_years_to_read(year_a, year_b)
        )
        report_unreadable(unpacked_a.unreadable(), output_dir)
    else:
        files_a, files_b = (
            read_landing(spark, path, packed) for path in (input_a, input_b)
        )
        unpacked_a = unpack_files(files_a, get_years_to_read(year_a))
        unpacked_b = unpack_files(files_b, get_years_to_read(year_b))
        report_unreadable(
            unpacked_a.unreadable().union(unpacked_b.unreadable()), output_dir
        )

    if unpacked_a is unpacked_b and get_years_to_read(year_a, year_b):
        comparison = compare.compare_years(
            screen.apply(compute_yearly_stats(_read_quotes(unpacked_a))), year_a, year_b
        )
    else:
        comparison = compare.compare_periods(
            screen.apply(compute_stats_for_year(_read_quotes(unpacked_a), year_a)),
            screen.apply(compute_stats_for_year(_read_quotes(unpacked_b), year_b)),
        )
    comparison = checkpoint(comparison)
    header = [rename_map.get(name, name) for name in comparison.columns]
    write_csv(comparison.toDF(*header), join(output_dir, "comparison"))
    movers = publish_ranking(
        compare.top_movers(comparison, top_n),
        lambda df: render_comparison_report(df, label_a, label_b),
        output_dir,
    )
    return Result(comparison, movers.report)


@job
def top_movers(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    year_a: int,
    year_b: int,
    *,
    min_first_price: float = COMPARABLE.min_first_price,
    min_days: int = COMPARABLE.min_days,
    min_volume: float = COMPARABLE.min_volume,
    top_n: int = 20,
) -> Result:
    """Find the tickers in a quotes table whose return changed most between two years."""
    screen = Screen(min_first_price, min_days, min_volume)
    stats = compute_yearly_stats(
        read_valid_quotes(spark, input_path, years=[year_a, year_b])
    )
    comparison = compare.compare_years(screen.apply(stats), year_a, year_b)
    ranked_df = compare.top_movers(comparison, top_n).select(
        "rank",
        "ticker",
        "return_pct_a",
        "return_pct_b",
        "total_volume_a",
        "total_volume_b",
        "delta_return",
        "abs_delta",
        format_comparison_line().alias("report_line"),
    )
    return publish_ranking(
        ranked_df,
        lambda df: render_comparison_report(df, str(year_a), str(year_b)),
        output_dir,
    )
