"""Approximate quantiles, distinct counts and heavy hitters using bounded-size sketches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
    xxhash64,
)

from quotemill.operators.markets import MARKET_DAY_KEYS
from quotemill.operators.ranking import top
from quotemill.operators.stats import YEAR_KEYS, with_trade_year
from quotemill.workspace import checkpoint

GRAINS = ("month", "quarter", "year")

# 2^14 HyperLogLog buckets give a standard error of 0.8% in at most 16 KiB.
_HLL_LG_CONFIG_K = 14
_WEIGHTS_SCHEMA = "trade_year int, ticker string, trades long"


def estimate_screen_quantiles(
    quotes: DataFrame,
    metrics: Sequence[str] = ("close", "trades", "quantity"),
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 4_000,
) -> DataFrame:
    """Estimate metric percentiles per year and market. Rank error is about ``1 / accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = [
        struct(
            lit(name).alias("metric"),
            count(name).alias("value_count"),
            lit(list(percentiles)).alias("percent"),
            percentile_approx(col(name).cast("double"), probabilities, accuracy).alias(
                "estimate"
            ),
        )
        for name in metrics
    ]
    keys = ["trade_year", "market_type"]
    return (
        with_trade_year(quotes)
        .groupBy(*keys)
        .agg(array(*summaries).alias("summaries"))
        .select(*keys, inline("summaries"))
        .select(
            *keys, "metric", "value_count", inline(arrays_zip("percent", "estimate"))
        )
        .select(*keys, "metric", "percent", "value_count", "estimate")
    )


def build_ticker_sketches(quotes: DataFrame) -> DataFrame:
    """Compute the quote count and a mergeable HyperLogLog ticker sketch per day and market."""
    # Hash the ticker first, because the sketch would otherwise ignore the blank ticker.
    ticker_sketch = hll_sketch_agg(xxhash64("ticker"), _HLL_LG_CONFIG_K).alias(
        "tickers"
    )
    return quotes.groupBy(*MARKET_DAY_KEYS).agg(
        count("*").alias("quote_count"), ticker_sketch
    )


def estimate_active_tickers(
    sketches: DataFrame, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Roll up daily sketches to quote counts and distinct ticker estimates by period and market."""
    periods = [
        struct(
            lit(grain).alias("grain"), trunc("trade_date", grain).alias("period_start")
        )
        for grain in grains
    ]
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start", "market_type")
        .agg(
            F.sum("quote_count").alias("quote_count"),
            hll_sketch_estimate(hll_union_agg("tickers")).alias("ticker_estimate"),
        )
    )


def find_heavy_hitters(
    quotes: DataFrame, top_n: int = 20, counters: int = 10_000
) -> DataFrame:
    """Estimate each year's most traded tickers, tracking at most ``counters`` per year and task.

    ``trades_estimate`` never overcounts, and undercounts by at most ``year_trades / counters``.
    """
    if counters < top_n:
        raise ValueError(f"{counters} counters can't hold the top {top_n}")
    weights = (
        with_trade_year(quotes).filter(col("trades") > 0).select(*YEAR_KEYS, "trades")
    )
    estimates = checkpoint(
        weights.mapInArrow(
            partial(_summarize_frequent_items, counters), _WEIGHTS_SCHEMA
        )
        .groupBy(*YEAR_KEYS)
        .agg(F.sum("trades").alias("trades_estimate"))
    )
    # Small enough to broadcast: one row per four-digit year.
    yearly_totals = estimates.groupBy("trade_year").agg(
        F.sum("trades_estimate").alias("year_trades")
    )
    top_tickers = top(
        estimates.dropna(subset="ticker"), top_n, "trades_estimate", ["trade_year"]
    )
    return top_tickers.join(broadcast(yearly_totals), "trade_year")


def _summarize_frequent_items(
    counters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a weighted Misra-Gries summary for each year in one partition.

    ``credit`` is the counter that determines eviction, while ``trades`` accumulates all of a
    ticker's trades since it entered the summary. Trades of evicted tickers are emitted as rows
    with a null ticker, which keeps the yearly total exact.
    """
    summaries_by_year: dict[int, pa.Table] = {}
    column_names = [*YEAR_KEYS, "trades", "credit"]
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table.append_column("credit", table["trades"])
        for year in pc.unique(table["trade_year"]).to_pylist():
            rows = table.filter(pc.field("trade_year") == year)
            rows = pa.concat_tables(
                [summaries_by_year.get(year, rows[:0]), rows], promote_options="default"
            )
            groups = rows.group_by(list(YEAR_KEYS), use_threads=False)
            rows = groups.aggregate(
                [("trades", "sum"), ("credit", "sum")]
            ).rename_columns(column_names)
            if len(rows) > counters:
                indices = np.argpartition(-rows["credit"].to_numpy(), counters)
                rows, evicted = rows.take(indices[:counters]), rows.take(
                    indices[counters:]
                )
                credit = pc.subtract(rows["credit"], evicted["credit"][0])
                rows = rows.drop_columns("credit").append_column("credit", credit)
                evicted_trades = [pc.sum(evicted["trades"]).as_py()]
                null_ticker_arrays = [
                    pa.array([year], pa.int32()),
                    pa.nulls(1, pa.string()),
                    pa.array(evicted_trades),
                ]
                yield pa.record_batch(null_ticker_arrays, column_names[:3])
            summaries_by_year[year] = rows
    for rows in summaries_by_year.values():
        yield from rows.drop_columns("credit").to_batches()
