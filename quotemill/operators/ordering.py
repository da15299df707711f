"""Window operations for groups too large for a single task.

A window function sends each group to one task. When the data is skewed, rows are instead
range-partitioned by group and sort keys, which splits a large group across several partitions
(identified by ``_slice``). Each partition is processed independently, then adjusted with values
carried over from the group's earlier partitions. Only the last group in a partition can continue
into the next, so the carryover table has one row per partition regardless of the data.

``sort_keys`` must be unique within each group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
)

from quotemill.workspace import checkpoint, get_shuffle_partitions

SortKeys = Sequence[Column | str]

# A partition is skewed if its row count exceeds twice the average plus this threshold.
SKEW_THRESHOLD_CONF_KEY = "spark.quotemill.skewAllowanceRows"
_DEFAULT_SKEW_THRESHOLD = "1000"


def with_global_row_number(
    df: DataFrame, sort_keys: SortKeys, output_col: str
) -> DataFrame:
    """Sort globally and add a 1-based ``bigint`` row number. The result stays sorted."""
    position_cols = {
        "_slice": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    partitioned = checkpoint(df.orderBy(*sort_keys).withColumns(position_cols))
    rows_before = F.sum("_size").over(Window.orderBy("_slice")) - col("_size")
    offsets = (
        partitioned.groupBy("_slice")
        .agg(count("*").alias("_size"), F.min("_row").alias("_first"))
        .select("_slice", (rows_before - col("_first") + 1).alias("_shift"))
    )
    row_number = col("_row") + col("_shift")
    return partitioned.join(broadcast(offsets), "_slice").select(
        row_number.alias(output_col), *df.columns
    )


def with_group_row_number(
    df: DataFrame, group_keys: Sequence[str], sort_keys: SortKeys, output_col: str
) -> DataFrame:
    """Add a 1-based ``bigint`` row number within each group."""
    return with_running_sums_and_lags(
        df, group_keys, sort_keys, sums={output_col: lit(1)}
    )


def with_running_sums_and_lags(
    df: DataFrame,
    group_keys: Sequence[str],
    sort_keys: SortKeys,
    sums: Mapping[str, Column],
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and lagged values within each group, ordered by ``sort_keys``.

    ``sums`` maps output column names to non-null numeric expressions, summed through the current row.
    ``previous`` maps output column names to expressions lagged by one row (null in the first row).
    """
    df, previous = checkpoint(df), previous or {}
    if _is_skewed(df, group_keys):
        return _apply_range_partitioned_window(
            df, group_keys, sort_keys, sums, previous
        )
    return df.select(
        "*",
        *_build_window_columns(
            Window.partitionBy(*group_keys).orderBy(*sort_keys), sums, previous
        ),
    )


def _is_skewed(df: DataFrame, group_keys: Sequence[str]) -> bool:
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    partition_sizes = df.groupBy(pmod(F.hash(*group_keys), lit(num_partitions))).count()
    (excess_rows,) = partition_sizes.agg(
        F.max("count") - 2 * F.sum("count") / num_partitions
    ).first()
    return (excess_rows or 0) > int(
        spark.conf.get(SKEW_THRESHOLD_CONF_KEY, _DEFAULT_SKEW_THRESHOLD)
    )


def _build_window_columns(
    window: WindowSpec, sums: Mapping[str, Column], previous: Mapping[str, Column]
) -> list[Column]:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return [
        *(
            F.sum(value).over(running_window).alias(name)
            for name, value in sums.items()
        ),
        *(lag(value).over(window).alias(name) for name, value in previous.items()),
    ]


def _apply_range_partitioned_window(
    df: DataFrame,
    group_keys: Sequence[str],
    sort_keys: SortKeys,
    sums: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partition_window = Window.partitionBy("_slice", *group_keys).orderBy(*sort_keys)
    row_number = F.row_number().over(partition_window).alias("_row")
    partitioned = checkpoint(
        df.repartitionByRange(num_partitions, *group_keys, *sort_keys)
        .withColumn("_slice", spark_partition_id())
        .repartitionById(num_partitions, "_slice")
        .select(
            "*", row_number, *_build_window_columns(partition_window, sums, previous)
        )
    )
    group_struct = struct(*group_keys)
    carryover = _compute_partition_carryover(
        partitioned, group_struct, list(sums), previous
    )

    def get_carryover(name: str) -> Column:
        return when(col("_carry._group") == group_struct, col("_carry")[name])

    is_first_row = col("_row") == 1
    joined = partitioned.join(
        broadcast(carryover), col("_slice") == col("_next_slice"), "left"
    )
    return joined.select(
        *df.columns,
        *(
            (col(name) + coalesce(get_carryover(name), lit(0))).alias(name)
            for name in sums
        ),
        *(
            when(is_first_row, get_carryover(n)).otherwise(col(n)).alias(n)
            for n in previous
        ),
    )


def _compute_partition_carryover(
    partitioned: DataFrame,
    group_struct: Column,
    sums: Sequence[str],
    previous: Mapping[str, Column],
) -> DataFrame:
    """Compute each partition's carryover: its last group's key, running totals and last values."""
    lag_inputs = [value.alias(name) for name, value in previous.items()]
    group_window = Window.partitionBy("_group").orderBy("_slice")
    running_totals = [F.sum(name).over(group_window).alias(name) for name in sums]
    return (
        partitioned.groupBy("_slice")
        .agg(
            F.max(
                struct(group_struct.alias("_group"), "_row", *sums, *lag_inputs)
            ).alias("last")
        )
        .select("_slice", "last.*")
        .withColumn("_next_slice", lead("_slice").over(Window.orderBy("_slice")))
        .select(
            "_next_slice", struct("_group", *running_totals, *previous).alias("_carry")
        )
    )
