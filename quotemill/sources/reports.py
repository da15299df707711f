"""Read the text reports written by jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from quotemill import filesystem


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read each UTF-8 text file as one ``report``, with its URI as ``report_id``."""
    files_df = spark.read.text(
        filesystem.require_path(spark, path), True, recursiveFileLookup=True
    )
    report = regexp_replace("value", r"\n\z", "").alias("report")
    return files_df.select(col("_metadata.file_path").alias("report_id"), report)
