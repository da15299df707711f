"""Detect daily return outliers with iterative sigma clipping, so one outlier can't mask another."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    inline,
    sort_array,
    struct,
)


def detect_return_outliers(daily: DataFrame, max_deviations: float = 3.0) -> DataFrame:
    """Find returns removed by sigma clipping, with the iteration (``round_no``) that removed each.

    Each iteration removes a ticker's remaining returns that are more than ``max_deviations`` sample
    standard deviations from their mean, until no more are removed. A ticker has at most one return
    per calendar day, so its whole series is processed in memory, which avoids a shuffle per
    iteration.
    """

    @arrow_udf("array<int>")
    def sigma_clip_udf(series: pa.Array) -> pa.Array:
        return _sigma_clip_batch(series, max_deviations)

    return (
        daily.filter(col("return_pct").isNotNull())
        .groupBy("ticker")
        .agg(sort_array(collect_list(struct("trade_date", "return_pct"))).alias("day"))
        .withColumn("round_no", sigma_clip_udf("day.return_pct"))
        .select("ticker", inline(arrays_zip("day", "round_no")))
        .filter(col("round_no") > 0)
        .select("ticker", "day.*", "round_no")
    )


def _sigma_clip_batch(series: pa.ListArray, max_deviations: float) -> pa.ListArray:
    """Sigma-clip a batch of series. Return the iteration that removed each value, or 0 if kept."""
    values = series.flatten().to_numpy()
    lengths = series.value_lengths().to_numpy()
    series_ids = np.repeat(np.arange(len(series)), lengths)
    removal_iterations = np.zeros(len(values), dtype=np.int32)
    active_idx = np.arange(len(values))
    for iteration in count(1):
        if not active_idx.size:
            break
        group_ids = series_ids[active_idx]
        sample_size = np.bincount(group_ids)[group_ids]
        deviation = (
            values[active_idx]
            - np.bincount(group_ids, values[active_idx])[group_ids] / sample_size
        )
        stddev = np.sqrt(
            np.bincount(group_ids, deviation**2)[group_ids]
            / np.maximum(sample_size - 1, 1)
        )
        is_outlier = np.abs(deviation) > max_deviations * stddev
        removal_iterations[active_idx[is_outlier]] = iteration
        active_idx = active_idx[
            ~is_outlier & (np.bincount(group_ids, is_outlier)[group_ids] > 0)
        ]
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]), removal_iterations
    )
