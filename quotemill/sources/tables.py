"""Read Parquet tables by path, or by name within a data directory."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from quotemill import filesystem


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a directory."""
    return filesystem.join(data_dir, f"{table_name}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet, raising a clear error if the path is missing or isn't valid Parquet."""
    filesystem.require_path(spark, path)
    try:
        return spark.read.parquet(str(path))
    except (PySparkException, Py4JJavaError) as error:
        raise ValueError(f"Input is not readable as Parquet: {path}") from error


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table by name from a data directory."""
    return read_parquet(spark, table_path(data_dir, table_name))


def with_source_order(source_df: DataFrame, order_column: str) -> DataFrame:
    """Add ``order_column``, a (file path, row index) struct, to a direct Parquet scan if absent."""
    if order_column in source_df.columns:
        return source_df
    return source_df.withColumn(
        order_column, struct("_metadata.file_path", "_metadata.row_index")
    )
