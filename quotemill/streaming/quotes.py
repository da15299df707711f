"""Streaming jobs that process raw quote lines and quote files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, year

from quotemill.filesystem import join
from quotemill.functions.text import fingerprint
from quotemill.jobs import Result, job
from quotemill.jobs.outputs import report_errors
from quotemill.operators.decode import CORE_FIELDS, decode_quotes, usable_quotes
from quotemill.operators.markets import MARKET_DAY_KEYS, TOTAL_FIELDS, daily_totals
from quotemill.operators.reports import render_ranking_report
from quotemill.operators.screens import LIQUID, Screen, screened_top
from quotemill.operators.stats import YEAR_KEYS, compute_yearly_stats
from quotemill.sinks.files import write_json_lines, write_parquet, write_reports
from quotemill.sinks.store import AppendStore, MergeStore, month_partition
from quotemill.sources.landing import list_skipped_files
from quotemill.sources.quote_files import unpack_files
from quotemill.sources.tables import read_parquet
from quotemill.streaming.runner import (
    FILES_SCHEMA,
    LINES_SCHEMA,
    read_folder_stream,
    read_parquet_stream,
    run,
    store_changes,
)
from quotemill.workspace import scratch_scope


@job
def stream_quote_files(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    packed: bool = False,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> Result:
    """Decode incoming files, append them to ``quotes`` and record failures in ``unreadable``.

    The stream skips names that start with ``_`` or ``.``, which mark in-progress uploads. These
    files are also recorded as unreadable until they are renamed.
    """
    quotes_dir = join(output_dir, "quotes")
    unreadable_dir = join(output_dir, "unreadable")

    def append_batch(files_df: DataFrame, load_id: str) -> None:
        # Each micro-batch writes its own partition, which is overwritten if the batch is retried.
        partition_dir = f"load={load_id}"
        with scratch_scope():
            unpacked = unpack_files(files_df)
            write_parquet(
                decode_quotes(unpacked.lines).drop("line"),
                join(quotes_dir, partition_dir),
            )
            write_json_lines(unpacked.unreadable(), join(unreadable_dir, partition_dir))
            if not packed:
                skipped_errors_df = _get_skipped_file_errors(
                    list_skipped_files(spark, input_path)
                )
                report_errors(
                    skipped_errors_df,
                    join(unreadable_dir, "load=none"),
                    "Files not taken",
                )

    if packed:
        stream_df = read_parquet_stream(
            spark, input_path, FILES_SCHEMA, files_per_batch
        )
    else:
        stream_df = read_folder_stream(spark, input_path, files_per_batch)
    run(stream_df, append_batch, output_dir, interval)
    return Result(read_parquet(spark, quotes_dir).drop("load"))


def _get_skipped_file_errors(skipped_df: DataFrame) -> DataFrame:
    """Return errors for files the stream skips: empty ZIP or Parquet files, and hidden files."""
    hidden_file_message = lit(
        "A name on its path starts with _ or . and so marks an unfinished upload"
    )
    empty_file_errors_df = unpack_files(skipped_df.filter("size = 0")).unreadable()
    return empty_file_errors_df.union(
        skipped_df.filter("size > 0").select(
            "file_id", "file_path", hidden_file_message
        )
    )


@job
def stream_ticker_stats(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> Result:
    """Update each ticker's yearly ``stats`` as raw lines arrive."""
    lines_df = read_parquet_stream(spark, input_path, LINES_SCHEMA, files_per_batch)
    store = MergeStore(spark, join(output_dir, "stats"), YEAR_KEYS, col("trade_year"))
    upsert_batch = partial(store_changes, store)
    run(
        compute_yearly_stats(usable_quotes(lines_df)),
        upsert_batch,
        output_dir,
        interval,
    )
    return Result(store.read())


@job
def stream_screened_top(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    min_first_price: float = LIQUID.min_first_price,
    min_days: int = LIQUID.min_days,
    min_volume: float = LIQUID.min_volume,
    top_n: int = 10,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> Result:
    """Update each year's screened ``ranking`` and its ``report`` as raw lines arrive."""
    lines_df = read_parquet_stream(spark, input_path, LINES_SCHEMA, files_per_batch)
    stats_store = MergeStore(
        spark, join(output_dir, "stats"), YEAR_KEYS, col("trade_year")
    )
    screen = Screen(min_first_price, min_days, min_volume, LIQUID.positive)
    group_columns = ["trade_year"]
    ranking_store = get_ranking_store(spark, output_dir)

    def publish_batch(updates_df: DataFrame, load_id: str) -> None:
        store_changes(stats_store, updates_df, load_id)
        # Re-rank the full table, since a ticker can move up without any new quotes of its own.
        ranking_store.replace(
            load_id, screened_top(stats_store.read(), screen, top_n, group_columns)
        )
        report_df = render_ranking_report(ranking_store.read(), screen, group_columns)
        write_reports(report_df, join(output_dir, "report"), group_columns)

    run(
        compute_yearly_stats(usable_quotes(lines_df)),
        publish_batch,
        output_dir,
        interval,
    )
    ranking_df = ranking_store.read()
    return Result(ranking_df, render_ranking_report(ranking_df, screen, group_columns))


def get_ranking_store(spark: SparkSession, output_dir: str) -> MergeStore:
    """Return the ranking store of :func:`stream_screened_top`, readable while the stream runs."""
    return MergeStore(spark, join(output_dir, "ranking"), YEAR_KEYS, col("trade_year"))


@job
def stream_distinct_quotes(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> Result:
    """Append valid lines to ``quotes``, dropping duplicates no matter how late they arrive.

    Duplicates share a trade date, so each micro-batch is deduplicated against only the month
    partitions it touches, reading only their fingerprint column.
    """
    lines_df = read_parquet_stream(
        spark, input_path, LINES_SCHEMA, files_per_batch
    ).select("line")
    partition_expr = month_partition(col("trade_date"))
    schema = _parse_quotes_with_fingerprint(lines_df).schema
    store = AppendStore(spark, join(output_dir, "quotes"), partition_expr, schema)

    def append_batch(batch_df: DataFrame, _load_id: str) -> None:
        store.append_unseen(
            _parse_quotes_with_fingerprint(batch_df.distinct()), ["fingerprint"]
        )

    run(lines_df, append_batch, output_dir, interval)
    return Result(store.read().drop("fingerprint"))


def _parse_quotes_with_fingerprint(lines_df: DataFrame) -> DataFrame:
    return usable_quotes(lines_df, CORE_FIELDS).withColumn(
        "fingerprint", fingerprint(col("line"))
    )


@job
def stream_market_totals(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> Result:
    """Update daily ``totals`` per market, revising past days when late quotes arrive."""
    lines_df = read_parquet_stream(spark, input_path, LINES_SCHEMA, files_per_batch)
    store = MergeStore(
        spark, join(output_dir, "totals"), MARKET_DAY_KEYS, year("trade_date")
    )
    upsert_batch = partial(store_changes, store)
    run(
        daily_totals(usable_quotes(lines_df, TOTAL_FIELDS)),
        upsert_batch,
        output_dir,
        interval,
    )
    return Result(store.read())
