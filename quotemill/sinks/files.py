"""Write results as Parquet, CSV, JSON and text.

Each result is written to its own folder in overwrite mode, so a rerun replaces it. To prevent data
loss from a mistyped path, a folder is rejected if it overlaps the job's input or contains anything
other than previous output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from quotemill.functions.dates import format_date
from quotemill.functions.text import quoted_col
from quotemill.operators.reports import format_report_text
from quotemill.sinks.guard import check_replaceable


def _create_overwrite_writer(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    check_replaceable(df.sparkSession, path)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_by) if partition_by else writer


def initialize_output(spark: SparkSession, path: str) -> None:
    """Overwrite any previous output with an empty one that has no ``_SUCCESS`` marker."""
    empty_df = spark.range(0).selectExpr("id", "id AS part")
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    _create_overwrite_writer(empty_df, path, ["part"]).options(
        **no_marker_options
    ).json(path)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write Snappy-compressed Parquet and return the table read back from ``path``."""
    _create_overwrite_writer(df, path, partition_by).parquet(path, compression="snappy")
    columns = [quoted_col(name) for name in df.columns]
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*columns)


def with_text_dates(df: DataFrame) -> DataFrame:
    """Format all date and timestamp columns as ``yyyyMMdd`` strings, as stored in bar tables."""
    temporal_types = (DateType, TimestampType, TimestampNTZType)
    temporal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, temporal_types)
    ]
    return df.withColumns(
        {name: format_date(quoted_col(name)) for name in temporal_columns}
    )


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV with a header, preserving any sort order across part files."""
    _create_overwrite_writer(df, path, partition_by).csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_json_lines(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write UTF-8 JSON Lines, one object per row."""
    _create_overwrite_writer(df, path, partition_by).json(path)


def write_reports(
    reports: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write each report to its own UTF-8 text file, partitioned by the ``partition_by`` columns."""
    _create_overwrite_writer(
        reports.select(*partition_by, format_report_text()), path, partition_by
    ).text(path)


def write_watchlists(watchlists: DataFrame, path: str) -> DataFrame:
    """Write each watchlist as a JSON object with ``list_id`` and ``tickers``, and read them back.

    Each file holds many watchlists, one per line, to avoid the small files problem.
    """
    documents = watchlists.select("list_id", "tickers")
    write_json_lines(documents, path)
    return watchlists.sparkSession.read.json(path, documents.schema, mode="FAILFAST")
