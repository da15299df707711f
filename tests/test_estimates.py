"""Tests that sketches stay within their error bounds and models beat baselines on holdout data."""

from __future__ import annotations

import json
import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, when

from quotemill.jobs import estimates as jobs
from quotemill.models.liquidity_tiers import liquidity_tiers
from quotemill.models.volume_forecast import forecast_volume, mean_squared_errors
from quotemill.operators import sketches
from quotemill.plans import estimates
from quotemill.plans.inputs_sql import USABLE_QUOTES_SQL
from quotemill.plans.series_sql import DAILY_RETURNS_SQL
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_line_rows,
    make_quote_line,
    collect_rows,
    settings,
    write_table,
    read_output_text,
)

DAYS = [date(2024, 11, 22) + timedelta(offset) for offset in range(80)]


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    sql = f"""
        SELECT trade_year, market_type, metric, list(value ORDER BY value) FROM (
            UNPIVOT (FROM ({USABLE_QUOTES_SQL})) ON "close", trades, quantity INTO NAME metric
            VALUE value)
        GROUP BY ALL"""
    values_by_key = {
        tuple(key): values
        for *key, values in connect_duckdb(data_dir).sql(sql).fetchall()
    }
    approx_rows = collect_rows(estimates.approx_screen_quantiles(spark, data_dir))
    assert Counter(row[:3] for row in approx_rows) == dict.fromkeys(values_by_key, 6)
    for *key, percentile, count, estimate in approx_rows:
        values = values_by_key[tuple(key)]
        assert count == len(values) and estimate in values
        assert bisect_left(values, estimate) <= (percentile / 100 + 0.001) * count + 1
        assert bisect_right(values, estimate) >= (percentile / 100 - 0.001) * count - 1


def test_approx_active_ticker_counts_are_within_five_percent(spark, data_dir):
    sql = f"""
        SELECT grain, date_trunc(grain, trade_date)::DATE, market_type, count(*),
            count(DISTINCT ticker)
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM ({USABLE_QUOTES_SQL}))
        GROUP BY ALL"""
    exact_rows = sorted(connect_duckdb(data_dir).sql(sql).fetchall())
    approx_rows = sorted(collect_rows(estimates.approx_active_tickers(spark, data_dir)))
    for (*actual, estimate), (*expected, exact_count) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert actual == expected and abs(estimate - exact_count) <= max(
            2, exact_count * 0.05
        )


def test_heavy_hitters_are_exact_within_sketch_capacity(spark, data_dir):
    sql = f"""
        SELECT trade_year, row_number() OVER (PARTITION BY trade_year ORDER BY n DESC, ticker) AS r,
            ticker, n, sum(n) OVER (PARTITION BY trade_year)
        FROM (SELECT trade_year, ticker, sum(trades) AS n FROM ({USABLE_QUOTES_SQL}) GROUP BY ALL)
        WHERE n > 0 QUALIFY r <= 20"""
    exact_rows = connect_duckdb(data_dir).sql(sql).fetchall()
    assert_same_rows(estimates.approx_heavy_tickers(spark, data_dir), exact_rows)


def test_heavy_hitters_stay_within_error_bound_beyond_sketch_capacity(spark):
    rng, capacity = random.Random(2), 50
    rows = [
        (DAYS[0], str(int(rng.paretovariate(0.4))), rng.randint(1, 9))
        for _ in range(20_000)
    ]
    weights = Counter()
    for _, ticker, trades in rows:
        weights[ticker] += trades
    quotes_df = spark.createDataFrame(
        rows, "trade_date date, ticker string, trades long"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        heavy_hitters = sketches.find_heavy_hitters(quotes_df, 5, capacity).collect()
    assert {row.ticker for row in heavy_hitters} == {
        ticker for ticker, _ in weights.most_common(5)
    }
    for row in heavy_hitters:
        assert row.year_trades == weights.total()
        assert (
            0 <= weights[row.ticker] - row.trades_estimate <= weights.total() / capacity
        )


def _compute_tiers(spark, profiles):
    schema = "ticker int, days_count long, total_trades long, total_volume long"
    stats_df = spark.createDataFrame(
        [(i, *profile) for i, profile in enumerate(profiles)], schema
    )
    return sorted(collect_rows(liquidity_tiers(stats_df)))


def test_tiers_recover_four_synthetic_clusters_ordered_by_volume(spark):
    rng = random.Random(4)
    true_tiers = [1] * 150 + [2] * 40 + [3] * 20 + [4] * 5
    profiles = [
        [int(base**t * rng.uniform(1, 1.5)) for base in (3, 10, 40)] for t in true_tiers
    ]
    actual = np.array(_compute_tiers(spark, profiles))
    log_features = np.log1p(profiles)
    assert np.allclose(
        actual[:, 1:4], (log_features - log_features.mean(0)) / log_features.std(0)
    )
    assert actual[:, 4].tolist() == true_tiers


def test_clustering_handles_fewer_profiles_than_tiers(spark):
    actual = _compute_tiers(spark, [(1, 0, None), (1, 0, 0), (1, 0, 9)])
    assert [(row[1], row[4]) for row in actual] == [(0, 1), (0, 1), (0, 2)]


def test_sample_tickers_are_assigned_to_nearest_centroid(spark, data_dir):
    actual = np.array(
        collect_rows(
            estimates.cluster_liquidity_profiles(spark, data_dir).drop("ticker")
        )
    )
    z_scores, tiers = actual[:, :3], actual[:, 3]
    centroids = np.array([z_scores[tiers == tier].mean(0) for tier in (1, 2, 3, 4)])
    nearest_tiers = np.linalg.norm(z_scores[:, None] - centroids, axis=2).argmin(1) + 1
    assert (nearest_tiers == tiers).mean() >= 0.95 and (
        np.diff(centroids[:, 2]) >= 0
    ).all()


def test_forecast_beats_naive_baseline_without_lookahead(spark):
    rng = random.Random(6)
    cutoff_date = date(2025, 1, 20)
    rows = [
        (
            f"T{ticker_id}",
            day,
            5,
            None if day.day == 13 == ticker_id else int(math.exp(log_volume)),
        )
        for ticker_id in range(30)
        for day in DAYS[ticker_id * 2 :]
        for log_volume in [rng.gauss(5 + ticker_id / 5, 1)]
    ]
    df = spark.createDataFrame(
        rows, "ticker string, trade_date date, trades long, volume long"
    )
    forecast_df = forecast_volume(df, 2025)
    errors = mean_squared_errors(forecast_df)
    assert errors["predicted_mse"] <= 0.7 * errors["baseline_mse"]

    masked_df = df.withColumn(
        "volume", when(col("trade_date") < cutoff_date, col("volume"))
    )
    expected_df, actual_df = (
        result_df.filter(col("trade_date") <= cutoff_date).drop("actual")
        for result_df in (forecast_df, forecast_volume(masked_df, 2025))
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("examples", [0, 1, 30])
def test_forecast_handles_small_or_empty_training_set(spark, caplog, examples):
    rows = [("A", day, 5, 2**i - 1) for i, day in enumerate(DAYS[39 - examples : 41])]
    df = spark.createDataFrame(
        rows, "ticker string, trade_date date, trades long, volume long"
    )
    (row,) = forecast_volume(df, 2025).collect()
    assert row.predicted == pytest.approx(
        row.actual if examples else row.baseline, abs=1e-3
    )
    assert ("Nothing before 2025" in caplog.text) == (examples == 0)


def test_forecast_is_finite_for_every_time_step_in_year(spark, data_dir):
    sql = f"""
        SELECT ticker, trade_date, ln(1 + coalesce(volume, 0)::DOUBLE) AS actual,
            lag(actual) OVER (PARTITION BY ticker ORDER BY trade_date) AS baseline
        FROM ({DAILY_RETURNS_SQL}) QUALIFY baseline IS NOT NULL AND year(trade_date) = 2025"""
    actual = collect_rows(estimates.forecast_next_volume(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in actual], connect_duckdb(data_dir).sql(sql).fetchall()
    )
    assert all(math.isfinite(row[4]) for row in actual)


def _generate_reviewed_moves():
    """Generate synthetic quotes and reviews with distinct split, data error and news patterns."""
    rng, lines, reviews = random.Random(8), [], []
    for ticker_id in range(12):
        ticker = f"T{ticker_id}"
        price = 10**9
        distribution_no = 100
        for i, day in enumerate(DAYS):
            cause = (
                rng.choice(["split", "data_error", "news", "news"])
                if i % 4 == 2
                else None
            )
            price = int(
                price * {"split": 0.5, "news": 1.3}.get(cause, rng.uniform(0.99, 1.01))
            )
            distribution_no += cause == "split"
            close = price * 10 if cause == "data_error" else price
            fields = {"avg_price": price, "distribution_no": distribution_no}
            lines.append(make_quote_line(ticker, day, close, **fields))
            reviews += [(len(reviews), ticker, day, cause)] if cause else []
    return lines, reviews


def test_move_classifier_trains_only_on_earlier_reviews(spark, tmp_path):
    lines, reviews = _generate_reviewed_moves()
    lines_path = write_table(tmp_path, "quote_lines", make_line_rows(lines))

    def classify(run_name, review_rows):
        path = write_table(tmp_path / run_name, "move_reviews", review_rows)
        result = jobs.classify_moves(
            spark, lines_path, path, str(tmp_path / run_name), 2025
        )
        return collect_rows(result.rows)

    predictions = classify("all", reviews)
    metrics = json.loads(read_output_text(tmp_path / "all/accuracy"))
    assert metrics["accuracy"] >= 0.95 and metrics["baseline_accuracy"] <= 0.65
    mislabeled = [
        (*row[:3], "unit_change" if row[2].year == 2025 else row[3]) for row in reviews
    ]
    assert_same_rows(classify("falsified", mislabeled), predictions)
    untrained_predictions = classify(
        "untrained", [row for row in reviews if row[2].year == 2025]
    )
    assert_same_rows(
        untrained_predictions, [(*row[:3], None, None) for row in predictions]
    )


def test_classifies_every_large_or_reviewed_move(spark, data_dir):
    sql = f"""
        SELECT ticker, trade_date, return_pct FROM ({DAILY_RETURNS_SQL}) AS m
        WHERE year(trade_date) = 2025 AND return_pct IS NOT NULL AND (abs(return_pct) >= 15
            OR EXISTS (FROM move_reviews AS r
                WHERE r.ticker = m.ticker AND r.trade_date = m.trade_date))"""
    actual = collect_rows(estimates.classify_move_causes(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in actual], connect_duckdb(data_dir).sql(sql).fetchall()
    )
    assert all(cause and 0 <= confidence <= 1 for *_, cause, confidence in actual)


def test_classifier_and_forecast_beat_baselines_on_largest_sample(
    spark, data_root, tmp_path
):
    lines_path, reviews_path = (
        f"{data_root}/sf0.1/{n}.parquet" for n in ("quote_lines", "move_reviews")
    )
    jobs.classify_moves(spark, lines_path, reviews_path, str(tmp_path), 2025)
    jobs.forecast_volume(spark, lines_path, str(tmp_path), 2025)
    classifier_metrics, forecast_metrics = (
        json.loads(read_output_text(tmp_path / n)) for n in ("accuracy", "errors")
    )
    assert (
        classifier_metrics["accuracy"] >= classifier_metrics["baseline_accuracy"] + 0.1
    )
    assert forecast_metrics["predicted_mse"] <= 0.9 * forecast_metrics["baseline_mse"]


def test_injected_errors_have_highest_anomaly_scores(spark, tmp_path):
    rng = random.Random(9)
    # Deliberately corrupted quotes, keyed by the expected anomaly signal.
    anomalies = {
        "close_off_average": make_quote_line(close="0000000010000"),
        "high_below_low": make_quote_line(high=990, low=1010),
        "turnover_off_value": make_quote_line(turnover=10**18 - 1),
        "missing_fields": make_quote_line(day="20250230"),
    }
    valid_lines = [
        make_quote_line(open=rng.randrange(980, 1020), high=1020, low=980)
        for _ in range(300)
    ]
    path = write_table(
        tmp_path, "quote_lines", make_line_rows([*anomalies.values(), *valid_lines])
    )
    scores_df = jobs.score_anomalies(spark, path, str(tmp_path / "out")).rows
    top_df = (
        scores_df.orderBy(desc("anomaly_score")).limit(4).select("line_id", "signal")
    )
    assert scores_df.count() == 304 and sorted(collect_rows(top_df)) == list(
        enumerate(anomalies, 1)
    )
