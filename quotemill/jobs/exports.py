"""Jobs that ingest uploaded delimited files, standalone or in ZIP archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when

from quotemill.filesystem import join
from quotemill.functions.text import has_suffix
from quotemill.jobs import Result, job
from quotemill.jobs.outputs import report_errors
from quotemill.operators.price_files import (
    deduplicate_prices,
    parse_price_records,
    find_files_without_prices,
)
from quotemill.sinks.files import write_parquet
from quotemill.sinks.typed_tables import build_folder_name, write_typed_tables
from quotemill.sources.archives import member_blocks, member_chunks
from quotemill.sources.delimited import parse_blocks, parse_files
from quotemill.sources.landing import BLOCK_BYTES, read_landing
from quotemill.sources.record_blocks import file_blocks


@job
def extract_archives(
    spark: SparkSession, input_path: str, output_dir: str, *, packed: bool = False
) -> Result:
    """Extract ZIP archives into one Parquet table of ``members`` and their binary content."""
    archives = read_landing(spark, input_path, packed, "archive_id")
    chunks = write_parquet(member_chunks(archives), join(output_dir, "members"))
    unreadable_df = chunks.filter(col("member_no") == 0).select(
        "archive_id", "file_path", "problem"
    )
    report_errors(unreadable_df, join(output_dir, "unreadable"), "Unreadable archives")
    members = chunks.filter((col("member_no") > 0) & (col("chunk_no") == 0))
    return Result(
        members.select(
            "archive_id", "member_no", "member_path", "status", "size_bytes", "sha256"
        )
    )


@job
def delimited_to_parquet(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    encoding: str | None = None,
    delimiter: str | None = None,
    block_bytes: int = BLOCK_BYTES,
    packed: bool = False,
) -> Result:
    """Convert delimited files to typed Parquet ``tables`` and profile their ``columns``.

    Encoding and delimiter are inferred per file unless specified. Files that can't be converted
    are listed under ``failures``.
    """
    tables = parse_files(
        read_landing(spark, input_path, packed), encoding, delimiter, block_bytes
    )
    profile_df = write_parquet(tables.column_profile(), join(output_dir, "columns"))
    folder = build_folder_name(col("file_id"), col("file_path"))
    write_typed_tables(tables, profile_df, folder, join(output_dir, "tables"))
    failures = tables.files.dropna(subset="problem").select(
        "file_id", "file_path", "problem"
    )
    report_errors(
        failures, join(output_dir, "failures"), "Files that weren't converted"
    )
    return Result(profile_df)


@job
def zip_to_parquet(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    block_bytes: int = BLOCK_BYTES,
    packed: bool = False,
) -> Result:
    """Convert every delimited member of ZIP archives to typed Parquet ``tables``.

    The ``manifest`` is written after the tables, with each member's status and any failure reason.
    """
    archives = read_landing(spark, input_path, packed, "archive_id")
    keys = ["archive_id", "member_no"]
    metadata_cols = ["file_path", "member_path", "status"]
    tables = parse_blocks(member_blocks(archives, block_bytes), keys, metadata_cols)
    folder = concat_ws(
        "/",
        build_folder_name(col("archive_id"), col("file_path")),
        build_folder_name(col("member_no"), col("member_path")),
    )
    write_typed_tables(
        tables, tables.column_profile(), folder, join(output_dir, "tables")
    )

    is_converted = col("problem").isNull()
    status = when(col("member_no") == 0, col("status")).when(is_converted, "converted")
    detail_cols = ["encoding", "delimiter", "column_names", "row_count"]
    manifest = tables.files.select(
        *keys,
        "file_path",
        "member_path",
        status.otherwise("failed").alias("status"),
        *(when(is_converted, col(name)).alias(name) for name in detail_cols),
        when(is_converted, folder).alias("folder"),
        "problem",
    )
    manifest = write_parquet(manifest, join(output_dir, "manifest"))
    failures = manifest.filter(~is_converted).select(
        "file_path", "member_path", "problem"
    )
    report_errors(
        failures, join(output_dir, "failures"), "Members that weren't converted"
    )
    return Result(manifest.drop("file_path", "folder", "problem"))


def merge_price_files(
    files: DataFrame, archives: DataFrame, output_dir: str
) -> DataFrame:
    """Merge DataFrames of standalone files and archives; see :func:`exports_to_price_table`."""
    standalone_blocks = file_blocks(files).withColumns(
        {"source": lit("file"), "member_no": lit(0)}
    )
    archive_blocks = member_blocks(archives).withColumn("source", lit("archive"))
    blocks = archive_blocks.withColumnRenamed("archive_id", "source_id").unionByName(
        standalone_blocks.withColumnRenamed("file_id", "source_id"),
        allowMissingColumns=True,
    )
    source_keys = ["source", "source_id", "member_no"]
    metadata_cols = ["file_path", "member_path"]
    tables = parse_blocks(blocks, source_keys, metadata_cols)
    failures = find_files_without_prices(tables.files).select(
        *source_keys, *metadata_cols, "problem"
    )
    report_errors(failures, join(output_dir, "failures"), "Files that gave no prices")

    records = parse_price_records(tables)
    is_valid = col("reason").isNull()
    rejected_df = records.filter(~is_valid).select(*source_keys, "record", "reason")
    write_parquet(rejected_df, join(output_dir, "rejected"))
    return write_parquet(
        deduplicate_prices(records.filter(is_valid), source_keys),
        join(output_dir, "prices"),
    )


@job
def exports_to_price_table(
    spark: SparkSession, input_path: str, output_dir: str
) -> Result:
    """Merge standalone and zipped price files into ``prices``, deduplicated by ticker and date.

    Each file has its own dialect and column names. Standalone files take precedence over archives;
    otherwise the last record is kept. Files that fail or lack a ticker, date or price column are
    listed under ``failures``, and records without valid values for those under ``rejected``.
    """
    uploads = read_landing(spark, input_path)
    is_zip = has_suffix(col("file_path"), "zip")
    archives = uploads.filter(is_zip).withColumnRenamed("file_id", "archive_id")
    return Result(merge_price_files(uploads.filter(~is_zip), archives, output_dir))
