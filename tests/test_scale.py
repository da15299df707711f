"""Test that physical plans scale to large and skewed data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, spark_partition_id

from quotemill.operators import markets, watchlist_returns, watchlists
from quotemill.operators.joins import lookup_join
from quotemill.plans import (
    bars,
    comparisons,
    ingestion,
    quality,
    rankings,
    series,
    steps,
)
from quotemill.plans import watchlists as lists
from quotemill.sources.quote_files import file_lines
from tests.support import FIXED_TIMESTAMP, make_df, settings, make_zip

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000
FULL_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "1000"}


@pytest.fixture
def sample(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def skew_sensitive(scattered):
    """Lower the AQE thresholds so kilobyte-sized partitions trigger skew join handling."""
    skew_conf = {
        # A partition counts as skewed at five times the median size, so many partitions are needed.
        "spark.sql.shuffle.partitions": "100",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    with settings(scattered, skew_conf):
        yield scattered


def _get_final_plan(df) -> str:
    with settings(df.sparkSession, FULL_PLAN_CONF):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def _max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_decoding_uses_no_python_udf_or_shuffle(spark, sample):
    plan = _get_final_plan(steps.full_quotes(spark, sample))
    assert not re.search("Python|Arrow|Exchange", plan)
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan


def test_year_filter_is_pushed_down(spark, sample):
    assert "StringStartsWith(line,012025)" in _get_final_plan(
        steps.labelled_stats(spark, sample)
    )
    plan = _get_final_plan(bars.cross_year_boundary_returns(spark, sample))
    assert (
        "StringStartsWith(data,2024)" in plan and "StringStartsWith(data,2025)" in plan
    )


def _capture_executed_plans(query, spark, data_dir: str) -> list[str]:
    """Run a query and return the physical plan of each execution it triggers, including writes."""

    def get_recent_executions() -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        status_store = spark._jsparkSession.sharedState().statusStore()
        recent = status_store.executionsList(
            max(status_store.executionsCount() - 40, 0), 40
        )
        return [recent.apply(index) for index in range(recent.size())]

    previous_ids = {execution.executionId() for execution in get_recent_executions()}
    with settings(spark, {"spark.sql.ui.explainMode": "simple", **FULL_PLAN_CONF}):
        query(spark, data_dir).collect()
    plans = (
        e.physicalPlanDescription()
        for e in get_recent_executions()
        if e.executionId() not in previous_ids
    )
    return [plan.partition("== Initial Plan ==")[0] for plan in plans]


@pytest.mark.parametrize(
    "query",
    [
        comparisons.top_movers,
        comparisons.ticker_churn,
        lists.watchlist_returns,
        lists.watchlist_reports,
    ],
)
def test_comparison_pushes_down_both_year_filters(spark, sample, query):
    scans = re.findall(
        "FileScan.*quote_lines.*",
        "\n".join(_capture_executed_plans(query, spark, sample)),
    )
    pushed_filter = "Or(StringStartsWith(line,012024),StringStartsWith(line,012025))"
    assert scans and all(pushed_filter in scan for scan in scans)


@pytest.mark.parametrize(
    "query",
    [comparisons.compare_years, ingestion.read_quote_files, bars.archives_to_bars],
)
def test_single_file_scan_produces_lines_and_errors(spark, sample, query):
    plans = "\n".join(_capture_executed_plans(query, spark, sample))
    assert len(re.findall("FileScan.*quote_files.parquet", plans)) == 1


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (series.daily_returns, "quote_lines"),
        (bars.top_returns, "daily_bars"),
        (ingestion.archives_to_top_returns, "/lines"),
    ],
)
def test_no_sort_before_first_shuffle(spark, sample, query, table):
    (plan,) = (
        p
        for p in _capture_executed_plans(query, spark, sample)
        if re.search(f"FileScan.*{table}", p)
    )
    first_stage = plan.rpartition("Exchange")[2]
    assert "HashAggregate" in first_stage and "Sort" not in first_stage


@pytest.mark.parametrize(
    "query",
    [
        steps.full_quotes,
        rankings.ticker_year_stats,
        rankings.returns_by_price_field,
        quality.field_quality_profile,
        quality.price_consistency_check,
    ],
)
def test_codegen_methods_stay_under_jit_limit(spark, sample, query):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        stages = query(spark, sample)._jdf.queryExecution().debug().codegenToSeq()
    sizes = [
        stages.apply(index)._3().maxMethodCodeSize() for index in range(stages.size())
    ]
    assert min(sizes) > 0 and max(sizes) < MAX_COMPILED_METHOD_BYTES


@pytest.mark.parametrize(
    "query",
    [
        rankings.ticker_year_stats,
        rankings.rolling_screen,
        rankings.top_returns_as_known,
        series.daily_returns,
        series.turnover_rollup,
        quality.correction_impact,
    ],
)
def test_quotes_are_partially_aggregated_before_first_shuffle(spark, sample, query):
    plan = query(spark, sample)._jdf.queryExecution().executedPlan().toString()
    assert "functions=[partial_" in plan.rpartition("Exchange")[2]


def test_rankings_apply_limit_before_shuffle(spark, data_root):
    sample_dir = str(data_root / "sf0.01")
    assert "TakeOrderedAndProject" in _get_final_plan(
        steps.screened_top(spark, sample_dir)
    )
    plan = _get_final_plan(rankings.monthly_top_returns(spark, sample_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def _make_skewed_df(spark, key_col: str):
    return spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id", f"string(if(id % 3 = 0, -1, id)) AS {key_col}"
    )


def test_lookup_join_splits_hot_key_between_aggregations_on_join_key(skew_sensitive):
    skewed_df = _make_skewed_df(skew_sensitive, "key")
    min_ids_df = skewed_df.groupBy("key").agg(F.min("id").alias("lowest"))
    ranges_df = (
        lookup_join(skewed_df, min_ids_df, ["key"])
        .groupBy("key")
        .agg(F.max(col("id") - col("lowest")))
    )
    assert "skew=true" in _get_final_plan(ranges_df)


def test_watchlist_returns_uses_skew_join_for_hot_ticker(skew_sensitive):
    skewed_df = _make_skewed_df(skew_sensitive, "ticker")
    watchlists_df = skewed_df.selectExpr("id AS list_id", "array(ticker) AS tickers")
    yearly_df = skewed_df.withColumn("trade_year", expr("int(2025 - id % 2)"))
    stats_df = yearly_df.groupBy("trade_year", "ticker").agg(
        avg("id").alias("return_pct")
    )
    assert "skew=true" in _get_final_plan(
        watchlist_returns.compute_watchlist_returns(watchlists_df, stats_df, [2025])
    )


def test_market_breadth_uses_skew_join_for_skewed_market(skew_sensitive):
    daily_df = _make_skewed_df(skew_sensitive, "market_type").selectExpr(
        "date'2025-01-02' AS trade_date", "market_type", "double(id) AS return_pct"
    )
    assert "skew=true" in _get_final_plan(markets.compute_market_breadth(daily_df))


def test_requests_for_single_watchlist_and_ticker_are_spread_across_partitions(
    scattered,
):
    requests_df = scattered.range(9000).selectExpr(
        "1L AS list_id",
        "'HOT' AS ticker",
        "timestamp_seconds(0) AS requested_at",
        "id AS request_id",
        "if(id % 3 = 2, 'remove', 'add') AS verb",
    )
    entries_df = scattered.createDataFrame(
        [], "list_id long, position int, ticker string"
    )
    outcomes_df = watchlists.request_outcomes(entries_df, requests_df)
    assert _max_partition_fraction(outcomes_df) < 0.25
    (updated_watchlist,) = watchlists.build_updated_watchlists(
        entries_df, outcomes_df, entries_df
    ).collect()
    assert tuple(updated_watchlist) == (1, [], 3000, 3000, 3000, 0)


def test_large_archive_lines_are_spread_across_partitions(scattered):
    archive = make_zip({"a.txt": b"01\n" * 9000})
    files_df = make_df(
        scattered, "quote_files", [(1, "a.zip", FIXED_TIMESTAMP, archive)]
    )
    assert _max_partition_fraction(file_lines(files_df, block_bytes=100)) < 0.25
