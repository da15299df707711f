"""Approximate aggregations, ML models and model-generated commentary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs import commentary
from quotemill.jobs import estimates as jobs
from quotemill.models.liquidity_tiers import liquidity_tiers
from quotemill.operators.decode import ACTIVITY_FIELDS
from quotemill.operators.sketches import find_heavy_hitters, estimate_screen_quantiles
from quotemill.plans import inputs
from quotemill.plans.inputs import PREVIOUS_YEAR, YEAR, get_quote_lines_path
from quotemill.sources.tables import table_path
from quotemill.workspace import get_output_folder

MODEL_URL_CONF_KEY = "spark.quotemill.model.url"
MODEL_NAME_CONF_KEY = "spark.quotemill.model.name"


def approx_screen_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price and liquidity percentiles per year and market to tune screen thresholds."""
    return estimate_screen_quantiles(
        inputs.quotes(spark, data_dir, ["market_type", *ACTIVITY_FIELDS])
    )


def approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct traded tickers per month, quarter and year from stored daily sketches."""
    return jobs.active_tickers(
        spark, get_quote_lines_path(data_dir), get_output_folder(spark, "sketches")
    ).rows


def approx_heavy_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 most traded tickers per year using bounded memory."""
    return find_heavy_hitters(inputs.quotes(spark, data_dir, ["trades"]))


def classify_move_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cause of each large price move in ``YEAR``, training on earlier review labels."""
    reviews_path = table_path(data_dir, "move_reviews")
    output_dir = get_output_folder(spark, "causes")
    return jobs.classify_moves(
        spark, get_quote_lines_path(data_dir), reviews_path, output_dir, YEAR
    ).rows


def cluster_liquidity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the tickers in ``YEAR`` into four liquidity tiers."""
    return liquidity_tiers(inputs.load_stats_for_year(spark, data_dir, YEAR))


def forecast_next_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily volume in ``YEAR`` one trading day ahead."""
    output_dir = get_output_folder(spark, "forecasts")
    return jobs.forecast_volume(
        spark, get_quote_lines_path(data_dir), output_dir, YEAR
    ).rows


def quote_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quote's anomaly score within its market and identify the anomalous feature."""
    return jobs.score_anomalies(
        spark, get_quote_lines_path(data_dir), get_output_folder(spark, "scores")
    ).rows


def model_commentary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate commentary for each report with the session's configured model (default 'echo')."""
    return commentary.model_commentary(
        spark,
        get_quote_lines_path(data_dir),
        get_output_folder(spark, "commentary"),
        PREVIOUS_YEAR,
        YEAR,
        bars_path=table_path(data_dir, "daily_bars"),
        **_get_model_config(spark),
    ).rows


def archives_to_commentary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ranking and movers reports with commentary from quote archives, per saved setting."""
    return commentary.archives_to_commentary(
        spark,
        table_path(data_dir, "quote_files"),
        get_output_folder(spark, "archive-commentary"),
        PREVIOUS_YEAR,
        YEAR,
        settings_path=table_path(data_dir, "screen_settings"),
        packed=True,
        **_get_model_config(spark),
    ).rows


def _get_model_config(spark: SparkSession) -> dict[str, str | None]:
    url = spark.conf.get(MODEL_URL_CONF_KEY, None)
    return {
        "url": url,
        "model": spark.conf.get(MODEL_NAME_CONF_KEY, None if url else "echo"),
    }
