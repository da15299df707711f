"""Splittable raw line readers. Each returns ``line`` and a ``line_id`` sortable in source order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    row_number,
    struct,
)
from pyspark.sql.types import LongType, StringType

from quotemill import filesystem
from quotemill.functions.text import quoted_col, decode_latin_1
from quotemill.layout import FIELDS
from quotemill.operators.joins import MAX_BROADCAST_ROWS
from quotemill.sources.landing import warn_of_hidden_files
from quotemill.sources.tables import read_parquet, with_source_order
from quotemill.workspace import checkpoint

# Ingestion metadata columns, preserved when present in the input.
_METADATA_COLUMNS = ("line_id", "file_id", "line_no", "file_name", "received_at")


def with_line_id(lines_df: DataFrame) -> DataFrame:
    """Add a ``line_id`` struct that sorts by ``file_id``, then by the per-file ``line_no``."""
    return lines_df.withColumn("line_id", struct("file_id", "line_no"))


def ensure_line_id(source_df: DataFrame) -> DataFrame:
    """Add ``line_id`` to a direct Parquet scan if missing, based on file and row position."""
    if "line_id" not in source_df.columns and {"file_id", "line_no"} <= set(
        source_df.columns
    ):
        return with_line_id(source_df)
    return with_source_order(source_df, "line_id")


def with_compact_line_id(lines_df: DataFrame) -> DataFrame:
    """If ``line_id`` is a (file name, number) struct, replace the name with the file's rank.

    Ordering is preserved, and aggregations can track two numeric fields without a sort. Ranks are
    valid only within this DataFrame and must not be stored. The input is returned unchanged if
    there are too many file names to broadcast.
    """
    id_type = lines_df.schema["line_id"].dataType
    if [field.dataType for field in getattr(id_type, "fields", ())] != [
        StringType(),
        LongType(),
    ]:
        return lines_df
    file_name, line_no = (col("line_id")[name] for name in id_type.names)
    files_df = checkpoint(lines_df.select(file_name.alias("_file")).distinct())
    if files_df.count() > MAX_BROADCAST_ROWS:
        return lines_df
    file_ranks_df = files_df.withColumn(
        "_rank", row_number().over(Window.orderBy("_file")).cast("long")
    )
    ranked_df = lines_df.join(
        broadcast(file_ranks_df), file_name.eqNullSafe(col("_file"))
    )
    return ranked_df.withColumn("line_id", struct("_rank", line_no)).select(
        *lines_df.columns
    )


def select_raw_lines(source_df: DataFrame, line_column: str | None = None) -> DataFrame:
    """Select the raw line column of a direct Parquet scan as ``line``, along with its metadata.

    ``line_column`` defaults to the column named ``line``, falling back to the first non-metadata
    column.
    """
    candidates = [name for name in source_df.columns if name not in _METADATA_COLUMNS]
    if line_column is None:
        line_column = "line" if "line" in candidates else next(iter(candidates), None)
    if line_column not in candidates or line_column in FIELDS:
        raise ValueError(f"No column of raw lines among {source_df.columns}")
    source_df = ensure_line_id(source_df)
    metadata_columns = [name for name in _METADATA_COLUMNS if name in source_df.columns]
    return source_df.select(
        *metadata_columns, quoted_col(line_column).cast("string").alias("line")
    )


def read_parquet_lines(
    spark: SparkSession, path: str, line_column: str | None = None
) -> DataFrame:
    """Read raw lines from a Parquet table using :func:`select_raw_lines`."""
    return select_raw_lines(read_parquet(spark, path), line_column)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read Latin-1 text files of any size, splitting lines on CRLF, LF or CR."""
    text_df = spark.read.text(filesystem.require_path(spark, path))
    warn_of_hidden_files(spark, path)
    # The counter only needs to increase within a file split, and task retries reproduce that order.
    line_id = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("counter"),
    )
    return text_df.select(
        line_id.alias("line_id"),
        col("_metadata.file_name").alias("file_name"),
        decode_latin_1(col("value")).alias("line"),
    )
