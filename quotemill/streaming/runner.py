"""Streaming sources with explicit schemas, and a ``foreachBatch`` runner for streaming jobs."""

from __future__ import annotations

import re
from collections.abc import Callable
from contextvars import copy_context
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from quotemill import filesystem
from quotemill.sinks.guard import check_no_input_overlap
from quotemill.sinks.store import MergeStore
from quotemill.sources.landing import (
    FOLDER_SCHEMA,
    build_files_df,
    get_max_inline_bytes,
)

LINES_SCHEMA = "line_id long, file_name string, received_at timestamp, line string"
FILES_SCHEMA = "file_id long, file_path string, received_at timestamp, content binary"
REQUESTS_SCHEMA = (
    "request_id long, list_id long, requested_at timestamp, verb string, ticker string"
)


def _create_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    # The default maxFileAge silently skips files more than a week older than the newest file.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from existing and newly arriving Parquet files in ``path``."""
    return _create_stream_reader(spark, schema, files_per_batch).parquet(
        _to_glob_pattern(spark, path)
    )


def read_folder_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and newly arriving files in ``path`` as a files DataFrame."""
    reader = _create_stream_reader(spark, FOLDER_SCHEMA, files_per_batch).format(
        "binaryFile"
    )
    listing_df = reader.load(_to_glob_pattern(spark, path))
    return build_files_df(
        listing_df, max_inline_bytes=get_max_inline_bytes(spark, path)
    )


def _to_glob_pattern(spark: SparkSession, path: str) -> str:
    # File streams accept a directory or a glob but not a single file; "{name}" makes it a glob.
    return re.sub(r"([^/]+)/*\Z", r"{\1}", filesystem.require_path(spark, path))


def store_changes(store: MergeStore, changed: DataFrame, load_id: str) -> None:
    """Upsert the aggregate rows changed by a micro-batch into ``store``."""
    if store.has_load(load_id):
        # The batch is already in the table, but must still be evaluated to update streaming state.
        changed.write.format("noop").mode("append").save()
    else:
        store.upsert(load_id, changed)


def run(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    output_dir: str,
    interval: str | None = None,
) -> None:
    """Call ``batch_handler`` with each micro-batch's new or updated rows and its load ID.

    An interrupted batch is replayed with the same load ID, so stores can skip it if it is already
    committed. If no data has arrived, ``batch_handler`` receives an empty batch so that the job's
    tables are still created.
    """
    # A stateful stream's session has adaptive query execution (AQE) disabled. Rooting each plan in
    # the caller's session restores skew handling for downstream joins and writes.
    empty_df = stream_df.sparkSession.createDataFrame([], stream_df.schema).limit(0)
    caller_context = copy_context()
    batch_processed = Event()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        caller_context.run(batch_handler, empty_df.union(batch_df), f"batch-{batch_id}")
        batch_processed.set()

    checkpoint_dir = filesystem.join(output_dir, "checkpoint")
    check_no_input_overlap(stream_df.sparkSession, checkpoint_dir)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not batch_processed.is_set():
        batch_handler(empty_df, "empty")
