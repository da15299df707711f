"""Ranking operators. Nulls sort last in both directions, and ties are broken by ascending ticker."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc_nulls_last,
    explode,
    lit,
    row_number,
    when,
)

from quotemill.operators.ordering import with_global_row_number, with_group_row_number

DIRECTIONS = ("desc", "asc")

# Up to this threshold, Spark limits each group to its top N rows before the window shuffle.
_GROUP_LIMIT_CONF_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def _build_sort_keys(metric: str, descending: bool) -> list[Column]:
    by_metric = desc_nulls_last(metric) if descending else asc_nulls_last(metric)
    return [by_metric, asc("ticker")]


def top(
    df: DataFrame,
    top_n: int,
    metric: str = "return_pct",
    within: Sequence[str] = (),
    descending: bool = True,
) -> DataFrame:
    """Return the ``top_n`` rows by ``metric``, overall or per group, with a 1-based ``rank``."""
    if top_n < 0:
        raise ValueError(f"The number of rows to rank can't be negative: {top_n}")
    sort_keys = _build_sort_keys(metric, descending)
    if top_n >= int(df.sparkSession.conf.get(_GROUP_LIMIT_CONF_KEY)):
        ranked = (
            with_group_row_number(df, within, sort_keys, "rank")
            if within
            else with_global_row_number(df, sort_keys, "rank")
        )
    else:
        candidates = df if within else df.orderBy(*sort_keys).limit(top_n)
        window = Window.partitionBy(*within).orderBy(*sort_keys)
        ranked = candidates.withColumn("rank", row_number().over(window))
    other_cols = [name for name in df.columns if name not in within]
    return ranked.filter(col("rank") <= top_n).select(
        *within, col("rank").cast("int"), *other_cols
    )


def rank_top_by_direction(
    df: DataFrame,
    top_n: int,
    metric: str = "return_pct",
    within: Sequence[str] = (),
    directions: Sequence[str] = DIRECTIONS,
) -> DataFrame:
    """Return the top (``direction`` 'desc') and bottom ('asc') rows in one pass over the input."""
    if not directions or not set(directions) <= set(DIRECTIONS):
        raise ValueError(f"Directions must be among {DIRECTIONS}, not {directions!r}")
    score = when(col("direction") == "desc", col(metric)).otherwise(-col(metric))
    exploded = df.withColumn("direction", explode(lit(sorted(set(directions)))))
    ranked = top(
        exploded.withColumn("_score", score), top_n, "_score", [*within, "direction"]
    )
    return ranked.drop("_score")


def rank_all(df: DataFrame, metric: str = "return_pct") -> DataFrame:
    """Rank all rows by ``metric`` in descending order, adding a 1-based ``bigint`` rank."""
    return with_global_row_number(df, _build_sort_keys(metric, descending=True), "rank")
