"""Forecast a ticker's volume on its next trading day."""

from __future__ import annotations

import logging

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, lit, row_number, try_divide

from quotemill.models.features import feature_vector, log1p_count
from quotemill.operators.daily import DAY_KEYS, ticker_window
from quotemill.workspace import checkpoint

log = logging.getLogger(__name__)


def forecast_volume(daily: DataFrame, year: int) -> DataFrame:
    """Return ``actual``, ``predicted`` and ``baseline`` ``ln(1 + volume)`` per day of ``year``.

    The baseline is the ticker's value on its previous trading day. A ridge regression, trained on
    earlier years, predicts the residual from how that day compared with the ticker's history. All
    features use only prior rows to avoid target leakage. Regularisation is stronger for smaller
    training sets. With no training data, this logs a warning and falls back to the baseline.
    """
    date_window = ticker_window()
    actual = col("actual")
    baseline = col("baseline")

    def trailing_mean(value: Column, start: int) -> Column:
        return avg(value).over(date_window.rowsBetween(start, -1))

    log_trades = log1p_count("trades")
    prior_day_count = row_number().over(date_window) - 1
    features = [
        trailing_mean(actual, -3) - baseline,
        trailing_mean(actual, -10) - baseline,
        trailing_mean(actual, Window.unboundedPreceding) - baseline,
        trailing_mean(log_trades, Window.unboundedPreceding)
        - lag(log_trades).over(date_window),
        baseline,
        try_divide(baseline, prior_day_count),
        try_divide(lit(1.0), prior_day_count),
    ]
    features_df = checkpoint(
        daily.filter(F.year("trade_date") <= year)
        .withColumn("actual", log1p_count("volume"))
        .withColumn("baseline", lag(actual).over(date_window))
        .select(
            *DAY_KEYS, "actual", "baseline", feature_vector(features).alias("features")
        )
        .dropna(subset="baseline")
    )
    train_df = features_df.filter(F.year("trade_date") < year).withColumn(
        "label", actual - baseline
    )
    forecasts = features_df.filter(F.year("trade_date") == year)
    if train_count := train_df.count():
        model = LinearRegression(regParam=0.001 + 1 / train_count, solver="normal").fit(
            train_df
        )
        forecasts = model.transform(forecasts)
    else:
        log.warning(
            "Nothing before %d to learn from, so each forecast is its baseline", year
        )
        forecasts = forecasts.withColumn("prediction", lit(0.0))
    predicted = (baseline + col("prediction")).alias("predicted")
    return forecasts.select(*DAY_KEYS, "actual", "baseline", predicted)


def mean_squared_errors(forecasts: DataFrame) -> dict[str, float | None]:
    """Compute the mean squared error of the forecast and of the baseline."""
    mse_exprs = [
        avg((col(name) - col("actual")) ** 2).alias(f"{name}_mse")
        for name in ("predicted", "baseline")
    ]
    return forecasts.agg(count("*").alias("forecasts"), *mse_exprs).first().asDict()
