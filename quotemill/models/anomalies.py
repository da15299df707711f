"""Score quotes for anomalies by comparing their field ratios with per-market baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from quotemill.layout import PRICE_FIELDS
from quotemill.models.features import log_ratio
from quotemill.operators.joins import lookup_join

_NUMERIC_FIELDS = (*PRICE_FIELDS, "trades", "quantity", "turnover", "quote_factor")
FIELDS = ("trade_date", "ticker", "market_type", *_NUMERIC_FIELDS)
_ID_COLUMNS = ("line_id", "ticker", "trade_date", "market_type")

# Standard deviations between the 5th and 95th percentiles of a normal distribution.
_CENTRAL_RANGE = 3.29
# Floor the scale so that a low-variance signal does not flag a 1% difference as an anomaly.
_MIN_SCALE = 0.02


def _signal_columns() -> dict[str, Column]:
    """Build per-quote signals, independent of price level and so comparable across tickers."""
    avg_price = col("avg_price")
    bid = col("best_bid")
    ask = col("best_ask")
    traded_value = try_divide(avg_price * col("quantity"), col("quote_factor"))
    return {
        "close_off_average": log_ratio(col("close"), avg_price),
        "open_off_average": log_ratio(col("open"), avg_price),
        "day_range": log_ratio(col("high"), col("low")),
        "high_below_low": (col("high") < col("low")).cast("double"),
        "offer_spread": when((bid > 0) & (ask > 0), log_ratio(ask, bid)),
        "turnover_off_value": log_ratio(col("turnover").cast("double"), traded_value),
        "trade_size": log_ratio(col("quantity"), col("trades")),
        "missing_fields": sum(
            isnull(n).cast("double") for n in ("trade_date", *_NUMERIC_FIELDS)
        ),
    }


def extract_signals(quotes: DataFrame) -> DataFrame:
    """Return the ID columns and anomaly signals for each quote."""
    return quotes.select(
        *_ID_COLUMNS, *(expr.alias(name) for name, expr in _signal_columns().items())
    )


def fit_baselines(signals: DataFrame) -> DataFrame:
    """Estimate each signal's centre and scale per market, using outlier-robust percentiles."""
    agg_exprs = []
    for name in _signal_names(signals):
        percentiles = percentile_approx(name, [0.05, 0.5, 0.95], 1_000)
        scale = greatest(
            (percentiles[2] - percentiles[0]) / _CENTRAL_RANGE, lit(_MIN_SCALE)
        )
        agg_exprs += [
            percentiles[1].alias(f"{name}_centre"),
            scale.alias(f"{name}_scale"),
        ]
    return signals.groupBy("market_type").agg(*agg_exprs)


def score_quotes(signals: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return each quote's ``anomaly_score`` (max absolute robust z-score) and its ``signal``."""
    z_scores = {
        name: F.abs(col(name) - col(f"{name}_centre")) / col(f"{name}_scale")
        for name in _signal_names(signals)
    }
    top_signals = [when(col(name) == col("anomaly_score"), name) for name in z_scores]
    return (
        lookup_join(signals, baselines, ["market_type"], "left")
        .withColumns(z_scores)
        .withColumn("anomaly_score", greatest(*z_scores, lit(0.0)))
        .select(*_ID_COLUMNS, "anomaly_score", coalesce(*top_signals).alias("signal"))
    )


def _signal_names(signals: DataFrame) -> list[str]:
    return [name for name in signals.columns if name not in _ID_COLUMNS]
