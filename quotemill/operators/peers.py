"""Find the tickers with the most highly correlated daily returns.

Each pair is correlated over its own common days, so comparisons can't be pruned with an index.
Instead, each year's tickers are hashed into blocks. Each pair of blocks is compared in one task
using matrix products, emitting only the top N peers per ticker. The full cross join is never
materialised.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    dayofyear,
    expr,
    greatest,
    lag,
    lit,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)

from quotemill.layout import CASH_MARKET
from quotemill.operators.daily import DAY_KEYS
from quotemill.operators.stats import YEAR_KEYS, with_trade_year
from quotemill.workspace import checkpoint

_PAIRS_SCHEMA = (
    "trade_year int, ticker string, peer string, common_days long, correlation double"
)
_CORRELATION_DECIMALS = 9
_PAIR_BATCH_SIZE = 10_000


def find_correlated_peers(
    daily: DataFrame,
    top_n: int = 5,
    min_days: int = 10,
    max_move_pct: float = 15.0,
    block_size: int = 1024,
) -> DataFrame:
    """Return the ``top_n`` peers by Pearson correlation for each year and ticker.

    Uses only cash-market returns between consecutive sessions. Moves of ``max_move_pct`` or more
    are excluded so that stock splits and data errors don't dominate. A pair must overlap on at
    least ``min_days`` days and half the year's sessions, and neither series may be constant over
    the overlap. Correlations equal to nine decimal places are ordered by peer ticker, ascending.
    """
    series = checkpoint(_build_yearly_series(daily, min_days, max_move_pct))
    # Safe to broadcast: one row per four-digit year.
    block_counts = series.groupBy("trade_year").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    block_id = pmod(xxhash64("ticker"), "blocks")
    all_block_ids = expr("explode(sequence(0, blocks - 1))")

    def group_by_block_pair(*block_cols: Column) -> GroupedData:
        replicated = series.join(broadcast(block_counts), "trade_year").select(
            *series.columns, *block_cols
        )
        return replicated.toDF(*series.columns, "row", "column").groupBy(
            "trade_year", "row", "column"
        )

    def correlate_blocks(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        return _select_top_pairs(left_block, right_block.sort_by("ticker"), top_n)

    pairs = (
        group_by_block_pair(block_id, all_block_ids)
        .cogroup(group_by_block_pair(all_block_ids, block_id))
        .applyInArrow(correlate_blocks, _PAIRS_SCHEMA)
    )
    rank_window = Window.partitionBy(*YEAR_KEYS).orderBy(
        F.round("correlation", _CORRELATION_DECIMALS).desc(), "peer"
    )
    ranked = pairs.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= top_n
    )
    return ranked.select(*YEAR_KEYS, "rank", "peer", "common_days", "correlation")


def _build_yearly_series(
    daily: DataFrame, min_days: int, max_move_pct: float
) -> DataFrame:
    """Collect returns into ``steps`` by year and ticker, dropping short or constant series."""
    daily_returns = checkpoint(
        daily.select(*DAY_KEYS, "prev_date", "market_type", "return_pct")
    )
    half_sessions = ceil(count("*").over(Window.partitionBy("trade_year")) / 2)
    # One row per day: 36,525 for a century, and under four million for all four-digit years.
    sessions = with_trade_year(daily_returns.select("trade_date").distinct()).select(
        "*",
        lag("trade_date").over(Window.orderBy("trade_date")).alias("prev_date"),
        greatest(half_sessions, lit(min_days)).alias("needs"),
    )
    observation = struct((dayofyear("trade_date") - 1).alias("day"), "return_pct")
    return (
        daily_returns.filter(
            (col("market_type") == CASH_MARKET) & (F.abs("return_pct") < max_move_pct)
        )
        .join(broadcast(sessions), ["trade_date", "prev_date"])
        .groupBy(*YEAR_KEYS, "needs")
        .agg(collect_list(observation).alias("steps"))
        .filter(size("steps") >= col("needs"))
        .filter(array_min("steps.return_pct") < array_max("steps.return_pct"))
    )


def _build_returns_matrix(series: pa.Table) -> np.ndarray:
    observations = series["steps"].combine_chunks()
    returns = np.full((len(series), 366), np.nan)
    days, values = (field.to_numpy() for field in observations.flatten().flatten())
    returns[pc.list_parent_indices(observations).to_numpy(), days] = values
    return returns


def _select_top_pairs(
    left_block: pa.Table, right_block: pa.Table, top_n: int
) -> pa.Table:
    """Select each left ticker's top peers from ``right_block``, which must be sorted by ticker."""
    x = _build_returns_matrix(left_block)
    y = _build_returns_matrix(right_block)
    self_idx = pc.index_in(
        left_block["ticker"], right_block["ticker"].combine_chunks()
    ).fill_null(-1)
    is_not_self = self_idx.to_numpy()[:, None] != np.arange(len(y))
    left_idx, right_idx = _find_candidate_pairs(
        x, y, is_not_self, left_block["needs"].to_numpy(), top_n
    )
    batches = np.array_split(
        np.arange(len(left_idx)), len(left_idx) // _PAIR_BATCH_SIZE + 1
    )
    common_days, corr = np.hstack(
        [
            _compute_correlations(x[left_idx[batch]], y[right_idx[batch]])
            for batch in batches
        ]
    )

    order = np.lexsort((right_idx, -corr.round(_CORRELATION_DECIMALS), left_idx))
    top_idx = order[
        (np.arange(len(left_idx)) - left_idx.searchsorted(left_idx) < top_n)
        & ~np.isnan(corr[order])
    ]
    columns = {name: left_block[name].take(left_idx[top_idx]) for name in YEAR_KEYS}
    columns |= {
        "peer": right_block["ticker"].take(right_idx[top_idx]),
        "common_days": common_days[top_idx].astype(int),
    }
    return pa.table(columns | {"correlation": corr[top_idx]})


def _find_candidate_pairs(
    x: np.ndarray,
    y: np.ndarray,
    is_eligible: np.ndarray,
    min_days: np.ndarray,
    top_n: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find pairs whose approximate correlation is in or near the top N, or numerically unstable."""
    (has_x, x), (has_y, y) = (
        (1.0 - np.isnan(matrix), np.nan_to_num(matrix)) for matrix in (x, y.T)
    )
    common_days = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    scaled_var_x = common_days * (x**2 @ has_y) - sum_x**2
    scaled_var_y = common_days * (has_x @ y**2) - sum_y**2
    is_eligible = is_eligible & (common_days >= min_days[:, None])
    is_stable = (
        is_eligible
        & (scaled_var_x > 1e-4 * sum_x**2)
        & (scaled_var_y > 1e-4 * sum_y**2)
    )
    padded_corr = np.full((len(x), y.shape[1] + top_n), -np.inf)
    approx_corr = padded_corr[:, top_n:]
    approx_corr[is_stable] = (common_days * (x @ y) - sum_x * sum_y)[
        is_stable
    ] / np.sqrt((scaled_var_x * scaled_var_y)[is_stable])
    threshold = np.partition(padded_corr, -top_n, axis=1)[:, -top_n, None] - 1e-7
    return np.nonzero(is_eligible & (~is_stable | (approx_corr >= threshold)))


def _compute_correlations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute row-wise overlap counts and correlations (NaN if either is constant on the overlap)."""
    overlap = ~np.isnan(x + y)
    first_idx = overlap.argmax(axis=1, keepdims=True)
    # Subtract the first overlapping value so that a constant series becomes exactly zero.
    x, y = (
        np.where(overlap, matrix - np.take_along_axis(matrix, first_idx, 1), 0)
        for matrix in (x, y)
    )
    x, y = (
        (matrix - matrix.mean(axis=1, where=overlap, keepdims=True)) * overlap
        for matrix in (x, y)
    )
    denominator = np.sqrt((x**2).sum(axis=1) * (y**2).sum(axis=1))
    return np.array(
        [
            overlap.sum(axis=1),
            (x * y).sum(axis=1) / np.where(denominator, denominator, np.nan),
        ]
    )
