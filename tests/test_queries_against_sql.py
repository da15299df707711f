"""Test that every query with reference SQL returns the same schema and rows as that SQL."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

from quotemill import plans
from quotemill.plans import (
    comparisons_sql,
    inputs_sql,
    rankings,
    rankings_sql,
    steps,
    steps_sql,
)
from tests.support import assert_matches_sql, connect_duckdb


def _queries_with_sql():
    for module in pkgutil.iter_modules(plans.__path__, "quotemill.plans."):
        if module.name.endswith("_sql") and module.name != inputs_sql.__name__:
            statements = vars(importlib.import_module(module.name))
            query_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, query in inspect.getmembers(query_module, inspect.isfunction):
                sql = statements.get(f"{name.upper()}_SQL")
                if sql and query.__module__ == query_module.__name__:
                    yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(_queries_with_sql()))
def test_query_matches_reference_sql(query_result, data_dir, sql):
    assert_matches_sql(query_result, connect_duckdb(data_dir), sql)


def test_ranking_reports_include_top_rows_and_screen_criteria(spark, data_dir):
    reports_df = rankings.ranking_reports(spark, str(data_dir))
    assert_matches_sql(
        reports_df.drop("header"),
        connect_duckdb(data_dir),
        rankings_sql.REPORT_BODIES_SQL,
    )
    expected_criteria = {
        "none": "no thresholds",
        "active": "total_trades > 0",
        "liquid": "first_price >= 1",
    }
    for report in reports_df.collect():
        assert report.header.startswith(f"Top {report.row_count}:")
        assert expected_criteria[report.screen] in report.header


def test_saved_ranking_report_ends_with_ranked_lines(spark, data_dir):
    sql = f"SELECT {inputs_sql.RANKING_LINE} FROM ({steps_sql.SCREENED_TOP_SQL}) ORDER BY rank"
    expected_lines = [line for (line,) in connect_duckdb(data_dir).sql(sql).fetchall()]
    (report,) = steps.report_via_text(spark, str(data_dir)).collect()
    assert report.text.endswith("\n\n" + "\n".join(expected_lines) + "\n")


def test_comparison_report_includes_both_years_and_top_movers(spark, data_dir):
    sql = f"SELECT report_line FROM ({comparisons_sql.TOP_MOVERS_SQL}) ORDER BY rank"
    expected_lines = [line for (line,) in connect_duckdb(data_dir).sql(sql).fetchall()]
    (report,) = steps.comparison_report(spark, str(data_dir)).collect()
    assert report.body == "\n".join(expected_lines)
    assert "2024" in report.header and "2025" in report.header
