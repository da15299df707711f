"""Group tickers into liquidity tiers with k-means, as an alternative to fixed thresholds."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    struct,
)

from quotemill.models.features import (
    feature_vector,
    repartition_deterministically,
    log1p_count,
)
from quotemill.workspace import cached, checkpoint

SCORE_COLUMNS = {
    "days_score": "days_count",
    "trades_score": "total_trades",
    "volume_score": "total_volume",
}


def liquidity_tiers(
    stats: DataFrame, num_tiers: int = 4, num_runs: int = 4, seed: int = 7
) -> DataFrame:
    """Return each ticker's standardised log days, trades and volume, and its 1-based ``tier``.

    Tiers are numbered by ascending mean volume. K-means can converge to a poor local optimum, so
    the best of ``num_runs`` initialisations is used.
    """
    log_counts = [
        log1p_count(stat_col).alias(name) for name, stat_col in SCORE_COLUMNS.items()
    ]
    scored, ticker_count = _standardize(checkpoint(stats.select("ticker", *log_counts)))
    features = feature_vector(col(name) for name in SCORE_COLUMNS).alias("features")
    # Many thinly traded tickers have identical scores, so deduplicate them and weight by count.
    distinct = repartition_deterministically(
        scored.groupBy(*SCORE_COLUMNS).count(), ticker_count, list(SCORE_COLUMNS)
    )
    with cached(distinct.select("*", features)) as points:
        cluster_count = min(num_tiers, points.count())
        if cluster_count < 2:
            return scored.withColumn("tier", lit(1))
        model = _fit_best_kmeans(points, cluster_count, range(seed, seed + num_runs))
        mean_volume = F.sum(col("volume_score") * col("count")) / F.sum("count")
        clusters = (
            model.transform(points)
            .groupBy("prediction")
            .agg(mean_volume.alias("volume"))
        )
        sorted_ids = [
            row.prediction
            for row in clusters.orderBy("volume", "prediction").take(num_tiers)
        ]
    tier = array_position(lit(sorted_ids), col("prediction")).cast("int").alias("tier")
    return model.transform(scored.select("*", features)).select(
        "ticker", *SCORE_COLUMNS, tier
    )


def _fit_best_kmeans(
    points: DataFrame, cluster_count: int, seeds: range
) -> KMeansModel:
    """Fit one model per seed in parallel and return the one with the lowest training cost."""

    @inheritable_thread_target(points.sparkSession)
    def fit(seed: int) -> KMeansModel:
        params = {
            "k": cluster_count,
            "initSteps": cluster_count,
            "maxIter": 50,
            "tol": 0.005,
        }
        return KMeans(weightCol="count", seed=seed, **params).fit(points)

    with ThreadPoolExecutor(len(seeds)) as pool:
        return min(pool.map(fit, seeds), key=lambda model: model.summary.trainingCost)


def _standardize(df: DataFrame) -> tuple[DataFrame, int]:
    """Convert each score column to z-scores (0 if constant), and also return the row count."""
    agg_exprs = [
        struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
        for name in SCORE_COLUMNS
    ]
    row_count, *column_stats = df.agg(count("*"), *agg_exprs).first()
    z_scores = {
        name: (col(name) - mean) / stddev if has_variance else lit(0.0)
        for name, (mean, stddev, has_variance) in zip(SCORE_COLUMNS, column_stats)
    }
    return df.withColumns(z_scores), row_count
