"""Tests that queries handle empty input tables."""

from __future__ import annotations

import pytest

from quotemill.cli import get_predefined_queries
from quotemill.plans import estimates, steps
from tests.awkward_tables import write_empty_tables

QUERIES = [
    query
    for query in get_predefined_queries().values()
    if query.__module__ != steps.__name__ and query is not estimates.model_commentary
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return str(write_empty_tables(tmp_path_factory.mktemp("empty")))


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(query_result):
    assert query_result.num_rows == 0


def test_reports_are_stored_for_empty_tables(spark, data_dir):
    comments_df = estimates.model_commentary(spark, data_dir)
    assert (
        comments_df.filter("report_id = 'movers'").first().report.startswith("Top 0:")
    )
