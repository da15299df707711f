"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from quotemill.operators.ordering import SKEW_THRESHOLD_CONF_KEY
from quotemill.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "quotemill-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny plans, so using only the C1 JIT compiler is faster.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Results must not depend on the session time zone, so test with one far from UTC.
            "spark.sql.session.timeZone": "Asia/Tokyo",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def scattered(spark):
    """Simulate large, skewed data: more partitions, forced skew splitting, no broadcast joins."""
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            SKEW_THRESHOLD_CONF_KEY: str(-(10**9)),
        },
    ):
        yield spark


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> Path:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root) -> Path:
    """Parametrize over the sample tables and, with ``scattered`` settings, the edge-case tables."""
    if request.param == "sample":
        return data_root / "sf0.01"
    request.getfixturevalue("scattered")
    return request.getfixturevalue("awkward_folder")


@pytest.fixture(scope="module")
def finished_queries() -> dict[tuple, Future]:
    return {}


@pytest.fixture
def query_result(request, spark, data_dir, query, finished_queries) -> pa.Table:
    """Return the result of running the test's ``query`` on ``data_dir``.

    A query on tiny data leaves most cores idle, so all selected cases of a test run concurrently.
    """
    if (query, data_dir) not in finished_queries:
        cases = (
            item for item in request.session.items if item.function is request.function
        )
        with ThreadPoolExecutor(6) as pool:
            for case_query in dict.fromkeys(
                case.callspec.params["query"] for case in cases
            ):
                future = pool.submit(
                    lambda q: q(spark, str(data_dir)).toArrow(), case_query
                )
                finished_queries[case_query, data_dir] = future
    return finished_queries[query, data_dir].result()
