"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence, xxhash64

from quotemill.workspace import get_shuffle_partitions

# For narrow rows, this limits the broadcast hash table to a few tens of megabytes.
MAX_BROADCAST_ROWS = 200_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed, to a ``lookup_df`` with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits
    skewed partitions across tasks. AQE won't split a join that shares its shuffle with an adjacent
    aggregation, so a hash of the keys is added as an extra join key to force a separate shuffle.
    """
    key_hash = {"_key_hash": xxhash64(*join_keys)}
    joined = df.withColumns(key_hash).join(
        lookup_df.withColumns(key_hash), [*join_keys, *key_hash], how
    )
    return joined.drop(*key_hash)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is within the limit."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def join_on_coarse_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    row_count: int,
    join_keys: Sequence[str],
    salt_by: str,
) -> DataFrame:
    """Join on low-cardinality keys, such as year, without losing parallelism.

    ``lookup_df`` has at most ``row_count`` rows and is broadcast if small. Otherwise ``df`` is
    salted on the ``salt_by`` column and the lookup table is replicated for each salt value.
    """
    if row_count <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), list(join_keys))
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_salt", pmod(F.hash(salt_by), lit(num_salts)))
    replicated = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted.join(replicated.hint("merge"), [*join_keys, "_salt"]).drop("_salt")
