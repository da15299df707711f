"""Jobs that edit and report on watchlists.

Watchlists are read from JSON files, or from a Parquet table of ``list_id`` and JSON ``doc``. Edit
jobs write JSON files to ``lists``, so one run's output can be used as the next run's input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, when

from quotemill.filesystem import join
from quotemill.jobs import Result, job
from quotemill.jobs.outputs import report_errors
from quotemill.layout import CASH_MARKET
from quotemill.operators import watchlists
from quotemill.operators.decode import filter_markets, usable_quotes
from quotemill.operators.lineage import current_tickers
from quotemill.operators.stats import compute_yearly_stats
from quotemill.operators.watchlist_returns import render_watchlist_reports
from quotemill.sinks.files import write_json_lines, write_parquet, write_watchlists
from quotemill.sinks.guard import check_no_input_overlap
from quotemill.sinks.store import bucket_partition
from quotemill.sources.lines import read_parquet_lines
from quotemill.sources.quotes import read_valid_quotes
from quotemill.sources.tables import read_parquet
from quotemill.sources.watchlists import (
    explode_tickers,
    parse_documents,
    read_documents,
    read_json_documents,
)
from quotemill.workspace import checkpoint

REPORT_BUCKETS = 16


def _load_watchlists(
    spark: SparkSession, lists_path: str, output_dir: str
) -> DataFrame:
    lists = checkpoint(
        parse_documents(read_documents(spark, lists_path))
        .withColumn("doc", when(col("broken"), col("doc")))
        .select("list_id", "tickers", "broken", "doc")
    )
    malformed = lists.filter("broken").select("list_id", "doc")
    report_errors(malformed, join(output_dir, "broken"), "Broken watchlists")
    return lists


def _apply_edit_requests(
    spark: SparkSession,
    lists_path: str,
    requests_path: str,
    output_dir: str,
    outcome_fn: Callable[[DataFrame, DataFrame], DataFrame],
    verbs: Sequence[str],
    upper: bool,
) -> tuple[DataFrame, DataFrame]:
    """Apply edit requests and write the ``outcomes``, ``ignored`` requests and updated ``lists``.

    Returns the outcomes and the updated watchlists with their outcome counts.
    """
    target_dir = join(output_dir, "lists")
    check_no_input_overlap(spark, target_dir)
    lists = _load_watchlists(spark, lists_path, output_dir)
    raw_requests = read_parquet(spark, requests_path)
    if lists.schema["list_id"].dataType != raw_requests.schema["list_id"].dataType:
        list_id_str = col("list_id").cast("string")
        lists, raw_requests = (
            df.withColumn("list_id", list_id_str) for df in (lists, raw_requests)
        )
    ignored = raw_requests.filter(~watchlists.is_actionable(verbs))
    ignored = write_parquet(ignored, join(output_dir, "ignored"))
    entries = explode_tickers(lists)
    requests = watchlists.get_actionable_requests(raw_requests, verbs, upper)
    outcomes = write_parquet(
        outcome_fn(entries, requests), join(output_dir, "outcomes")
    )
    list_ids = lists.select("list_id").union(ignored.select("list_id"))
    updated_lists = checkpoint(
        watchlists.build_updated_watchlists(entries, outcomes, list_ids)
    )
    write_watchlists(updated_lists, target_dir)
    return outcomes, updated_lists


@job
def import_watchlists(spark: SparkSession, input_path: str, output_dir: str) -> Result:
    """Import JSON files, one per watchlist and named after it, into a ``lists`` Parquet table."""
    return Result(
        write_parquet(read_json_documents(spark, input_path), join(output_dir, "lists"))
    )


@job
def watchlist_entries(spark: SparkSession, lists_path: str, output_dir: str) -> Result:
    """List each watchlist's tickers in order, and copy malformed documents to ``broken``."""
    return Result(explode_tickers(_load_watchlists(spark, lists_path, output_dir)))


@job
def watchlist_add(
    spark: SparkSession, lists_path: str, requests_path: str, output_dir: str
) -> Result:
    """Apply only the add requests, without normalizing tickers, and return the outcomes."""
    paths = lists_path, requests_path, output_dir
    outcomes, _ = _apply_edit_requests(
        spark, *paths, watchlists.add_outcomes, ["add"], upper=False
    )
    return Result(outcomes.drop("requested_at"))


@job
def watchlist_remove(
    spark: SparkSession, lists_path: str, requests_path: str, output_dir: str
) -> Result:
    """Apply only the remove requests, without normalizing tickers, and return the outcomes."""
    paths = lists_path, requests_path, output_dir
    outcomes, _ = _apply_edit_requests(
        spark, *paths, watchlists.remove_outcomes, ["remove"], upper=False
    )
    return Result(outcomes.drop("requested_at"))


@job
def watchlist_update(
    spark: SparkSession, lists_path: str, requests_path: str, output_dir: str
) -> Result:
    """Apply all requests in order, uppercasing tickers, and return lists with outcome counts."""
    paths = lists_path, requests_path, output_dir
    outcome_fn = watchlists.request_outcomes
    verbs = watchlists.REQUEST_VERBS
    _, lists = _apply_edit_requests(spark, *paths, outcome_fn, verbs, upper=True)
    return Result(lists)


@job
def watchlist_refresh(
    spark: SparkSession, lists_path: str, lines_path: str, output_dir: str
) -> Result:
    """Update each entry to its current ticker so renamed shares stay tracked, and write the lists.

    Resolves any chain of ticker and ISIN changes on the cash market.
    """
    lists = _load_watchlists(spark, lists_path, output_dir)
    quotes = usable_quotes(
        filter_markets(read_parquet_lines(spark, lines_path), CASH_MARKET), ["isin"]
    )
    renamed = checkpoint(
        watchlists.apply_ticker_renames(lists, current_tickers(quotes))
    )
    saved_lists = write_watchlists(renamed, join(output_dir, "lists"))
    metadata = renamed.drop("tickers").join(
        lists.select("list_id", "broken"), "list_id"
    )
    return Result(saved_lists.join(metadata, "list_id"))


@job
def watchlist_reports(
    spark: SparkSession,
    lists_path: str,
    lines_path: str,
    output_dir: str,
    year_a: int,
    year_b: int,
    *,
    buckets: int = REPORT_BUCKETS,
) -> Result:
    """Render a ranking and a two-year comparison for every watchlist.

    To avoid one small file per list, ``reports`` is written as UTF-8 JSON Lines, hash-partitioned
    by ``list_id`` into ``buckets`` directories. :func:`find_reports` reads only the matching one.
    """
    lists = parse_documents(read_documents(spark, lists_path))
    stats = compute_yearly_stats(
        read_valid_quotes(spark, lines_path, years=[year_a, year_b])
    )
    report_bodies = checkpoint(render_watchlist_reports(lists, stats, year_a, year_b))
    titles = {
        "ranking": f"best returns of {year_b}",
        "comparison": f"largest changes in return from {year_a} (A) to {year_b} (B)",
    }
    report_cols = [
        format_string(f"Watchlist %s: {title}.\n\n%s", "list_id", f"{name}_body").alias(
            name
        )
        for name, title in titles.items()
    ]
    list_id = col("list_id").cast("string")
    reports = report_bodies.select(
        "list_id", *report_cols, bucket_partition([list_id], buckets).alias("bucket")
    )
    write_json_lines(
        reports.hint("rebalance", "bucket"), join(output_dir, "reports"), ["bucket"]
    )
    return Result(report_bodies)


def find_reports(
    spark: SparkSession,
    output_dir: str,
    list_id: int | str,
    buckets: int = REPORT_BUCKETS,
) -> DataFrame:
    """Read the ranking and comparison that :func:`watchlist_reports` wrote for one list."""
    schema = "list_id string, ranking string, comparison string, bucket long"
    target_id = lit(str(list_id))
    return (
        spark.read.json(join(output_dir, "reports"), schema)
        .filter(
            (col("bucket") == bucket_partition([target_id], buckets))
            & (col("list_id") == target_id)
        )
        .drop("bucket")
    )
