"""Classify the causes of large price moves, using analyst reviews as training labels."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    count,
    datediff,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    try_divide,
    when,
)

from quotemill.layout import CASH_MARKET, OPTION_MARKETS
from quotemill.models.features import (
    feature_vector,
    repartition_deterministically,
    log_ratio,
    log1p_count,
)
from quotemill.operators.daily import DAY_KEYS, daily_returns, ticker_window
from quotemill.workspace import cached, checkpoint

FIELDS = (
    "market_type",
    "avg_price",
    "trades",
    "quantity",
    "quote_factor",
    "distribution_no",
)


def extract_move_features(quotes: DataFrame) -> DataFrame:
    """Return each daily price move with the ``features`` used to classify its cause.

    A split changes the distribution number, and a unit change alters the quote factor. A data
    error leaves the close far from the day's average price and reverts the next day. News causes
    above-average trading, while a thinly traded ticker jumps after a long trading gap.
    """
    date_window = ticker_window()
    ticker_partition = Window.partitionBy("ticker")
    last_values = [
        max_by(name, "line_id").alias(name) for name in ("avg_price", "quote_factor")
    ]
    log_return = col("move")
    close_deviation = col("stray")
    factor = col("quote_factor")
    daily = daily_returns(quotes, *last_values).withColumns(
        {
            "move": log_ratio(col("close"), col("prev_close")),
            "stray": F.abs(log_ratio(col("close"), col("avg_price"))),
        }
    )
    features = [
        log_return,
        F.abs(log_return),
        when(col("distribution_changed"), log_return),
        factor != lag(factor).over(date_window),
        greatest(close_deviation, lag(close_deviation).over(date_window)),
        try_divide(lead(log_return).over(date_window), log_return),
        try_divide(lag(log_return).over(date_window), log_return),
        log1p_count("trades"),
        avg(log1p_count("trades")).over(ticker_partition),
        log1p_count("trades") - avg(log1p_count("trades")).over(ticker_partition),
        log1p_count("volume") - avg(log1p_count("volume")).over(ticker_partition),
        datediff("trade_date", "prev_date"),
        col("market_type") == CASH_MARKET,
        col("market_type").isin(*OPTION_MARKETS),
    ]
    features_df = daily.select(
        *DAY_KEYS, "return_pct", feature_vector(features).alias("features")
    )
    return features_df.dropna(subset="return_pct")


def classify_moves(
    quotes: DataFrame,
    reviews: DataFrame,
    year: int,
    min_move_pct: float = 15.0,
    seed: int = 7,
) -> DataFrame:
    """Predict a ``cause`` and its ``confidence`` for each large or reviewed move in ``year``.

    A random forest is trained on reviews from earlier years, whose majority class is returned as
    ``baseline_cause``. All three columns are null if there is no training data.
    """
    moves = checkpoint(extract_move_features(quotes))
    join_keys = list(DAY_KEYS)
    reviewed = reviews.select(*join_keys, lit(True).alias("reviewed")).distinct()
    inference_df = (
        moves.filter(F.year("trade_date") == year)
        .join(reviewed, join_keys, "left")
        .filter(col("reviewed") | (F.abs("return_pct") >= min_move_pct))
    )
    # Collapse duplicate labels for a move into one training example, weighted by count.
    labels = reviews.filter(F.year("trade_date") < year).dropna(subset="cause")
    examples = checkpoint(
        labels.groupBy(*join_keys, "cause").count().join(moves, join_keys)
    )
    class_counts = dict(sorted(examples.groupBy("cause").sum("count").collect()))

    cause = confidence = lit(None)
    if class_counts:
        causes = lit(list(class_counts))
        labelled = examples.withColumn(
            "label", array_position(causes, col("cause")) - 1
        )
        classifier = RandomForestClassifier(
            weightCol="count",
            numTrees=40,
            maxDepth=7,
            featureSubsetStrategy="0.5",
            seed=seed,
        )
        with cached(
            repartition_deterministically(
                labelled, sum(class_counts.values()), [*join_keys, "cause"]
            )
        ) as train_df:
            inference_df = classifier.fit(train_df).transform(inference_df)
        cause = get(causes, col("prediction").cast("int"))
        confidence = array_max(vector_to_array(col("probability")))
    return inference_df.select(
        *join_keys,
        "return_pct",
        cause.cast("string").alias("cause"),
        confidence.cast("double").alias("confidence"),
        lit(max(class_counts, key=class_counts.get, default=None))
        .cast("string")
        .alias("baseline_cause"),
    )


def accuracy(predictions: DataFrame, reviews: DataFrame) -> dict[str, float | None]:
    """Compute model and baseline accuracy against analyst reviews of the predicted moves."""
    labels = reviews.dropna(subset="cause").withColumnRenamed("cause", "verdict")

    def accuracy_expr(col_name: str) -> Column:
        return avg((col(col_name) == col("verdict")).cast("double"))

    metrics = predictions.join(labels, list(DAY_KEYS)).agg(
        count("*").alias("reviews"),
        accuracy_expr("cause").alias("accuracy"),
        accuracy_expr("baseline_cause").alias("baseline_accuracy"),
    )
    return metrics.first().asDict()
