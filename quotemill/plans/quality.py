"""Data quality checks for raw lines and decoded quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs import ingestion as jobs
from quotemill.layout import NUMERIC_FIELDS
from quotemill.operators import quality, versions
from quotemill.operators.decode import decode_quotes
from quotemill.plans import inputs
from quotemill.workspace import get_output_folder


def record_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and files per record type, including headers, trailers and invalid records."""
    return quality.count_record_types(inputs.lines(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that lenient decoding would drop or misparse, with a reason for each."""
    output_dir = get_output_folder(spark, "quarantine")
    return jobs.quarantine_bad_lines(
        spark, inputs.get_quote_lines_path(data_dir), output_dir
    ).rows


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered file for completeness and count its late and duplicate quotes."""
    return quality.audit_deliveries(inputs.lines(spark, data_dir))


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, zero count, minimum and maximum of each numeric field per market."""
    quotes_df = decode_quotes(
        inputs.lines(spark, data_dir), ["market_type", *NUMERIC_FIELDS]
    )
    return quality.profile_numeric_fields(quotes_df)


def price_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes that fail cross-field consistency checks."""
    return quality.find_inconsistent_quotes(
        inputs.quotes(spark, data_dir, quality.CONSISTENCY_FIELDS)
    )


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicate and corrected quotes affect each ticker's yearly volume and return."""
    quotes_df = inputs.quotes(spark, data_dir, [*versions.QUOTE_KEY, "quantity"])
    return versions.compute_correction_impact(quotes_df)
