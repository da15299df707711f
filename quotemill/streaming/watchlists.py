"""Streaming jobs for watchlist membership updates and price-move alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from quotemill.filesystem import join
from quotemill.functions.dates import utc_date
from quotemill.jobs import Result, job
from quotemill.operators.decode import usable_quotes
from quotemill.operators.stats import YEAR_KEYS
from quotemill.operators.watchlist_returns import (
    holdings,
    find_large_move_days,
    build_watchlist_alerts,
)
from quotemill.operators.watchlists import (
    MEMBERSHIP_KEYS,
    get_actionable_requests,
    membership,
    merge_membership,
)
from quotemill.sinks.store import (
    AppendStore,
    MergeStore,
    bucket_partition,
    month_partition,
)
from quotemill.sources.watchlists import parse_documents, read_documents
from quotemill.streaming.runner import (
    LINES_SCHEMA,
    REQUESTS_SCHEMA,
    read_parquet_stream,
    run,
    store_changes,
)
from quotemill.workspace import checkpoint


@job
def stream_watchlist_membership(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    buckets: int = 8,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> Result:
    """Maintain ``membership`` per watchlist and ticker, handling late and duplicate requests.

    The ``requests`` log records the batch in which each request first arrived. A redelivery has
    its original's timestamp, so deduplication only reads the month partitions a batch touches.
    """
    request_stream = read_parquet_stream(
        spark, input_path, REQUESTS_SCHEMA, files_per_batch
    )
    request_month = month_partition(utc_date(col("requested_at")))
    log_schema = StructType.fromDDL(f"{REQUESTS_SCHEMA}, load_id string")
    request_log = AppendStore(
        spark, join(output_dir, "requests"), request_month, log_schema
    )
    membership_store = MergeStore(
        spark,
        join(output_dir, "membership"),
        MEMBERSHIP_KEYS,
        bucket_partition(MEMBERSHIP_KEYS, buckets),
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        requests_df = get_actionable_requests(batch_df).withColumn(
            "load_id", lit(load_id)
        )
        request_log.append_unseen(requests_df, ["request_id"])
        new_requests_df = request_log.read(around=batch_df).filter(
            col("load_id") == load_id
        )
        membership_store.merge(
            load_id,
            membership(new_requests_df),
            lambda old, new: merge_membership(old.union(new)),
        )

    run(request_stream, process_batch, output_dir, interval)
    return Result(membership_store.read())


@job
def stream_watchlist_alerts(
    spark: SparkSession,
    input_path: str,
    lists_path: str,
    output_dir: str,
    *,
    min_move_pct: int = 10,
    buckets: int = 8,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> Result:
    """Upsert ``alerts`` for each watched ticker with a large intraday price move.

    Streaming state is per ticker. Watchlists are parsed once and joined only to changed tickers,
    so a ticker on many lists produces one row per list rather than one per list and quote.
    """
    line_stream = read_parquet_stream(spark, input_path, LINES_SCHEMA, files_per_batch)
    holdings_df = checkpoint(
        holdings(parse_documents(read_documents(spark, lists_path)))
    )
    move_store = MergeStore(
        spark, join(output_dir, "moves"), YEAR_KEYS, col("trade_year")
    )
    alert_store = MergeStore(
        spark,
        join(output_dir, "alerts"),
        MEMBERSHIP_KEYS,
        bucket_partition(["ticker"], buckets),
    )

    def process_batch(changes_df: DataFrame, load_id: str) -> None:
        store_changes(
            move_store, changes_df.withColumn("load_id", lit(load_id)), load_id
        )
        moves_df = move_store.read()
        changed_tickers_df = moves_df.filter(col("load_id") == load_id).select("ticker")
        alert_store.upsert(
            load_id,
            build_watchlist_alerts(
                holdings_df, moves_df.join(changed_tickers_df, "ticker", "left_semi")
            ),
        )

    run(
        find_large_move_days(usable_quotes(line_stream, ["open"]), min_move_pct),
        process_batch,
        output_dir,
        interval,
    )
    return Result(alert_store.read())
