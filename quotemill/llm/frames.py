"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, max_by, struct, to_json, xxhash64

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of each query's shuffle files as soon as it finishes."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


def deduplicate_by_id(df: DataFrame, id_col: str, order_by: list[str]) -> DataFrame:
    """Drop rows with a null id and keep the greatest row per id, ranked by ``order_by``.

    Only the ids are shuffled unless there are duplicates.
    """
    df = df.filter(col(id_col).isNotNull())
    if df.groupBy(id_col).count().filter(col("count") > 1).isEmpty():
        return df
    # Break remaining ties on the row's JSON, which also covers unorderable types such as maps.
    max_row = max_by(struct("*"), struct(*order_by, to_json(struct("*"))))
    return df.groupBy(id_col).agg(max_row.alias("row")).select("row.*")


def sample_by_id(df: DataFrame, id_col: str, limit: int) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows, selected by id hash."""
    return df.orderBy(xxhash64(id_col), id_col).limit(limit)


def get_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` where ``label_col`` is 0 or 1; conflicts resolve to 1."""
    valid_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    valid_labels = valid_labels.filter(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_texts(docs: DataFrame, ids: DataFrame, limit: int) -> DataFrame:
    """Add ``text`` to a bounded sample of ``ids``, which is broadcast to avoid shuffling texts."""
    sample = broadcast(sample_by_id(ids, "doc_id", limit))
    return docs.select("doc_id", "text").join(sample, "doc_id")
