"""Feature engineering helpers shared by the models."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, lit, log, log1p

_ROWS_PER_PARTITION = 100_000


def log1p_count(col_name: str) -> Column:
    """Return ``ln(1 + x)`` of a count column, treating null as 0."""
    return log1p(coalesce(col_name, lit(0)))


def log_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the log ratio of two amounts, adding half a cent to each to keep it finite at zero."""
    return log((numerator + 0.005) / (denominator + 0.005))


def feature_vector(features: Iterable[Column]) -> Column:
    """Assemble the features into an MLlib vector, filling nulls with 0."""
    return array_to_vector(
        array(*(coalesce(f.cast("double"), lit(0.0)) for f in features))
    )


def repartition_deterministically(
    df: DataFrame, row_count: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition and sort by the unique ``keys`` so that seeded MLlib sampling is reproducible."""
    num_partitions = max(1, math.ceil(row_count / _ROWS_PER_PARTITION))
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
