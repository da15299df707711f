"""Jobs for cardinality estimation, classification, forecasting and anomaly detection."""

from __future__ import annotations

from pyspark.sql import SparkSession

from quotemill.filesystem import join
from quotemill.jobs import Result, job
from quotemill.jobs.outputs import report_metrics
from quotemill.models import anomalies, move_causes, volume_forecast
from quotemill.operators import sketches
from quotemill.operators.daily import day_summaries
from quotemill.operators.decode import decode_quotes
from quotemill.sinks.files import write_parquet
from quotemill.sources.lines import read_parquet_lines
from quotemill.sources.quotes import read_valid_quotes
from quotemill.sources.tables import read_parquet


@job
def active_tickers(spark: SparkSession, input_path: str, output_dir: str) -> Result:
    """Write compact daily ``sketches`` and use them to estimate distinct tickers per period."""
    quotes = read_valid_quotes(spark, input_path, ["market_type"])
    written_df = write_parquet(
        sketches.build_ticker_sketches(quotes), join(output_dir, "sketches")
    )
    return Result(sketches.estimate_active_tickers(written_df))


@job
def classify_moves(
    spark: SparkSession,
    input_path: str,
    reviews_path: str,
    output_dir: str,
    year: int,
    *,
    min_move_pct: float = 15.0,
) -> Result:
    """Write predicted ``causes`` of a year's large moves and their ``accuracy`` against reviews."""
    quotes = read_valid_quotes(spark, input_path, move_causes.FIELDS)
    reviews = read_parquet(spark, reviews_path)
    causes = move_causes.classify_moves(quotes, reviews, year, min_move_pct)
    written_df = write_parquet(causes, join(output_dir, "causes"))
    report_metrics(
        spark, move_causes.accuracy(written_df, reviews), join(output_dir, "accuracy")
    )
    return Result(written_df.drop("baseline_cause"))


@job
def forecast_volume(
    spark: SparkSession, input_path: str, output_dir: str, year: int
) -> Result:
    """Write next-day volume ``forecasts`` for a year, with model and baseline ``errors`` (MSE)."""
    daily_df = day_summaries(read_valid_quotes(spark, input_path))
    forecasts = volume_forecast.forecast_volume(daily_df, year)
    written_df = write_parquet(forecasts, join(output_dir, "forecasts"))
    report_metrics(
        spark,
        volume_forecast.mean_squared_errors(written_df),
        join(output_dir, "errors"),
    )
    return Result(written_df)


@job
def score_anomalies(spark: SparkSession, input_path: str, output_dir: str) -> Result:
    """Fit per-market baselines (``norms``) and write anomaly ``scores`` to rank likely bad data."""
    lines = read_parquet_lines(spark, input_path)
    quotes = anomalies.extract_signals(decode_quotes(lines, anomalies.FIELDS))
    baselines = write_parquet(
        anomalies.fit_baselines(quotes), join(output_dir, "norms")
    )
    return Result(
        write_parquet(
            anomalies.score_quotes(quotes, baselines), join(output_dir, "scores")
        )
    )
