"""Full and incremental ingestion of quote files and raw lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemill.functions.dates import before_utc_date
from quotemill.jobs import ingestion as jobs
from quotemill.jobs import loads
from quotemill.jobs.outputs import read_quote_lines
from quotemill.operators.versions import QUOTE_KEY
from quotemill.plans import inputs
from quotemill.plans.inputs import SECOND_LOAD_FROM, get_quote_lines_path
from quotemill.sources.tables import read_table, table_path
from quotemill.workspace import get_output_folder


def read_quote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read numbered lines from ZIP, Parquet and text quote files, reporting unreadable files."""
    files_df = read_table(spark, data_dir, "quote_files")
    return read_quote_lines(files_df, get_output_folder(spark, "quote-files"))


def archives_to_top_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all ZIP archives and rank each year's top 10 liquid tickers by return."""
    input_path = table_path(data_dir, "quote_files")
    output_dir = get_output_folder(spark, "archive-top")
    return jobs.archives_to_top_returns(spark, input_path, output_dir, packed=True).rows


def decode_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all 26 fields of each quote line and write them partitioned by trade year."""
    return jobs.decode_quotes(
        spark, get_quote_lines_path(data_dir), get_output_folder(spark, "quotes")
    ).rows


def _merge_in_two_loads(
    spark: SparkSession,
    data_dir: str,
    merge_fn: Callable[[DataFrame, str, str], DataFrame],
) -> DataFrame:
    lines_df = inputs.lines(spark, data_dir)
    store_dir = get_output_folder(spark, "store")
    is_first_load = before_utc_date(col("received_at"), SECOND_LOAD_FROM)
    merge_fn(lines_df.filter(is_first_load), store_dir, f"before-{SECOND_LOAD_FROM}")
    return merge_fn(
        lines_df.filter(~is_first_load), store_dir, f"from-{SECOND_LOAD_FROM}"
    )


def upsert_quote_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two successive loads into the store and return the latest version of each quote."""
    quotes_df = _merge_in_two_loads(spark, data_dir, loads.merge_quotes)
    return quotes_df.select(
        *QUOTE_KEY, "line_id", "close", "trades", "quantity", "turnover"
    )


def incremental_ticker_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly statistics after a second, incremental load, with each row's merge outcome."""
    return _merge_in_two_loads(spark, data_dir, loads.merge_stats)


def resumable_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first batch of quote files, resume over all files and return the manifest."""
    files_df = read_table(spark, data_dir, "quote_files")
    store_dir = get_output_folder(spark, "file-store")
    is_first_load = before_utc_date(col("received_at"), SECOND_LOAD_FROM)
    loads.load_new_files(files_df.filter(is_first_load), store_dir)
    return loads.load_new_files(files_df, store_dir).select(
        "file_id",
        "file_kind",
        "status",
        "line_count",
        "quote_count",
        "usable_count",
        "first_date",
        "last_date",
        "run_no",
    )
