"""Incremental load jobs. Each is safe to rerun after an interruption at any point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    nullif,
    timestamp_micros,
    unix_micros,
    when,
)

from quotemill import filesystem
from quotemill.filesystem import join
from quotemill.jobs import Result, job
from quotemill.operators.decode import (
    ALL_FIELDS,
    decode_quotes,
    is_usable,
    usable_quotes,
)
from quotemill.operators.joins import broadcast_if_small
from quotemill.operators.stats import (
    YEAR_KEYS,
    merge_summaries,
    statistics,
    summarize_quotes,
    with_trade_year,
)
from quotemill.operators.versions import QUOTE_KEY, get_latest_versions, newer_versions
from quotemill.sinks.files import write_parquet
from quotemill.sinks.store import MergeStore, month_partition
from quotemill.sources.landing import read_landing
from quotemill.sources.lines import read_parquet_lines
from quotemill.sources.quote_files import unpack_files
from quotemill.workspace import checkpoint


def merge_quotes(lines: DataFrame, store_dir: str, load_id: str) -> DataFrame:
    """Upsert the latest version of each quote from raw lines, and return all stored quotes."""
    store = MergeStore(
        lines.sparkSession, store_dir, QUOTE_KEY, month_partition(col("trade_date"))
    )
    quotes = usable_quotes(lines.select("line_id", "line"), ALL_FIELDS).drop("line")
    store.merge(load_id, get_latest_versions(quotes), newer_versions)
    return store.read()


def merge_stats(lines: DataFrame, store_dir: str, load_id: str) -> DataFrame:
    """Merge raw lines into a store of yearly summaries, and return all statistics.

    ``outcome`` indicates whether the load 'inserted' or 'updated' a row, or left it 'unchanged'.
    """
    load_lit = lit(load_id)

    def merge_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        first_load = coalesce(
            F.max(nullif(col("first_load"), load_lit)), load_lit
        ).alias("first_load")
        last_load = when(bool_or(col("last_load") == load_lit), load_lit).otherwise(
            F.max("last_load")
        )
        return merge_summaries(
            existing.unionByName(incoming),
            YEAR_KEYS,
            first_load,
            last_load.alias("last_load"),
        )

    store = MergeStore(lines.sparkSession, store_dir, YEAR_KEYS, col("trade_year"))
    summaries = summarize_quotes(with_trade_year(usable_quotes(lines)), YEAR_KEYS)
    store.merge(
        load_id,
        summaries.withColumns({"first_load": load_lit, "last_load": load_lit}),
        merge_rows,
    )
    outcome = (
        when(col("first_load") == load_lit, "inserted")
        .when(col("last_load") == load_lit, "updated")
        .otherwise("unchanged")
    )
    return store.read().select(*YEAR_KEYS, *statistics(), outcome.alias("outcome"))


def list_completed_runs(spark: SparkSession, store_dir: str) -> list[int]:
    """Return the sorted run numbers of all completed :func:`load_new_files` runs."""
    markers = filesystem.list_names(spark, join(store_dir, "runs"))
    return sorted(int(name) for name in markers if name.isdigit())


def read_loaded_table(spark: SparkSession, store_dir: str, table: str) -> DataFrame:
    """Read the ``quotes`` or ``manifest`` table for all completed runs, including ``run_no``."""
    table_dir = join(store_dir, table)
    run_paths = [
        join(table_dir, f"run_no={run_no}")
        for run_no in list_completed_runs(spark, store_dir)
    ]
    if not run_paths:
        raise FileNotFoundError(f"No run has finished in {store_dir} yet")
    return spark.read.option("basePath", table_dir).parquet(*run_paths)


def _find_new_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the files missing from the manifest, without reading any file contents."""
    arrivals = files.select("file_id", unix_micros("received_at").alias("arrival"))
    new_files = checkpoint(arrivals.join(manifest, "file_id", "left_anti"))
    new_count, min_arrival = new_files.agg(count("*"), F.min("arrival")).first()
    # This filter lets both directory and Parquet scans skip files older than the earliest new one.
    recent_files = files.filter(
        col("received_at") >= timestamp_micros(lit(min_arrival).cast("long"))
    )
    return recent_files.join(
        broadcast_if_small(new_files, new_count), "file_id", "left_semi"
    )


def load_new_files(files: DataFrame, store_dir: str) -> DataFrame:
    """Append quotes from files that are not yet in the manifest, and return the updated manifest.

    A run writes its quotes, then its manifest partition, and finally a completion marker.
    The next run reuses the number of an interrupted run, overwriting any partial output.
    """
    spark = files.sparkSession
    completed_runs = list_completed_runs(spark, store_dir)
    if completed_runs:
        files = _find_new_files(files, read_loaded_table(spark, store_dir, "manifest"))
    run_no = max(completed_runs, default=0) + 1

    unpacked = unpack_files(files)
    quotes = decode_quotes(unpacked.lines).drop("line")
    stored_quotes = write_parquet(quotes, join(store_dir, "quotes", f"run_no={run_no}"))
    usable_date = when(is_usable(), col("trade_date"))
    file_stats = stored_quotes.groupBy("file_id").agg(
        count("*").alias("quote_count"),
        count(usable_date).alias("usable_count"),
        F.min(usable_date).alias("first_date"),
        F.max(usable_date).alias("last_date"),
    )
    status = when(col("problem").isNull(), "loaded").otherwise("unreadable")
    manifest = (
        unpacked.files.withColumn("status", status)
        .join(file_stats, "file_id", "left")
        .fillna(0, ["quote_count", "usable_count"])
    )
    write_parquet(manifest, join(store_dir, "manifest", f"run_no={run_no}"))
    filesystem.write_note(spark, join(store_dir, "runs", str(run_no)))
    return read_loaded_table(spark, store_dir, "manifest")


@job
def upsert_quotes(
    spark: SparkSession, input_path: str, store_dir: str, load_id: str
) -> Result:
    """Upsert a batch of raw lines into a quote store, replacing resent and corrected quotes."""
    return Result(
        merge_quotes(read_parquet_lines(spark, input_path), store_dir, load_id)
    )


@job
def update_stats(
    spark: SparkSession, input_path: str, store_dir: str, load_id: str
) -> Result:
    """Incrementally update stored yearly ticker statistics from a batch of raw lines."""
    return Result(
        merge_stats(read_parquet_lines(spark, input_path), store_dir, load_id)
    )


@job
def load_files(
    spark: SparkSession, input_path: str, store_dir: str, *, packed: bool = False
) -> Result:
    """Load the quote files in a landing zone that no previous run has processed."""
    return Result(load_new_files(read_landing(spark, input_path, packed), store_dir))
