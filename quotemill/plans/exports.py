"""Queries over uploaded delimited files and archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs import exports as jobs
from quotemill.operators.price_files import compute_file_returns, price_columns
from quotemill.sources.delimited import validate_files, parse_files
from quotemill.sources.dialects import profile_encodings, with_dialect
from quotemill.sources.tables import read_table, table_path
from quotemill.workspace import get_output_folder


def extract_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all archive members, with size and checksum for those extracted successfully."""
    input_path = table_path(data_dir, "export_archives")
    output_dir = get_output_folder(spark, "members")
    return jobs.extract_archives(spark, input_path, output_dir, packed=True).rows


def zip_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all delimited archive members to Parquet and return the status of each."""
    input_path = table_path(data_dir, "export_archives")
    output_dir = get_output_folder(spark, "member-tables")
    return jobs.zip_to_parquet(spark, input_path, output_dir, packed=True).rows


def detect_export_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's encoding and check whether it is valid for the entire file."""
    return profile_encodings(read_table(spark, data_dir, "export_files"))


def detect_export_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's delimiter and report how it was chosen."""
    files_df = read_table(spark, data_dir, "export_files")
    return with_dialect(files_df).select("file_id", "delimiter", "basis")


def delimited_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all delimited files to typed Parquet and list the columns written."""
    input_path = table_path(data_dir, "export_files")
    output_dir = get_output_folder(spark, "file-tables")
    return jobs.delimited_to_parquet(spark, input_path, output_dir, packed=True).rows


def resolve_price_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the ticker, price and date columns of each valid file by name."""
    return price_columns(validate_files(read_table(spark, data_dir, "export_files")))


def export_file_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's return within each uploaded price file."""
    return compute_file_returns(
        parse_files(read_table(spark, data_dir, "export_files"))
    )


def exports_to_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all uploaded price files, standalone or zipped, into one price per ticker and day."""
    upload_dfs = (
        read_table(spark, data_dir, f"export_{name}") for name in ("files", "archives")
    )
    return jobs.merge_price_files(*upload_dfs, get_output_folder(spark, "price-table"))
