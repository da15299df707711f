"""Test queries that SQL can't express against row-by-row Python reference implementations."""

from __future__ import annotations

import hashlib
from codecs import BOM_UTF8
from collections import Counter, defaultdict
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pytest

from quotemill.plans import (
    bars,
    comparisons,
    estimates,
    exports,
    ingestion,
    series,
    steps,
    streams,
    watchlists,
)
from quotemill.plans.comparisons_sql import YEAR_COMPARISON_SQL
from quotemill.plans.inputs_sql import QUOTES_SQL, USABLE_QUOTES_SQL, YEAR_STATS_SQL
from quotemill.plans.series_sql import DAILY_RETURNS_SQL, TICKER_LINEAGE_RETURNS_SQL
from quotemill.plans.streams_sql import STREAM_SCREENED_TOP_SQL
from tests import brute_force
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    read_table_rows,
)


def _read_numbered_lines(data_dir, file_kinds=("zip", "parquet", "text")):
    return [
        (file_id, line_no, line)
        for file_id, path, _, content in sorted(
            read_table_rows(data_dir, "quote_files")
        )
        if brute_force.file_kind(path) in file_kinds
        for line_no, line in enumerate(
            brute_force.read_file_lines(path, content) or [], 1
        )
    ]


def _connect_with_quote_lines(numbered_lines):
    """Open DuckDB with a ``quote_lines`` view, packing file ID and line number into ``line_id``."""
    connection = duckdb.connect()
    rows = [
        (file_id << 32 | line_no, "", None, line)
        for file_id, line_no, line in numbered_lines
    ]
    connection.register("quote_lines", make_arrow_table("quote_lines", rows))
    return connection


@pytest.fixture
def tables(data_dir):
    files = read_table_rows(data_dir, "export_files")
    parsed = {
        file_id: brute_force.parse_table(content) for file_id, _, content in files
    }
    return {file_id: table for file_id, table in parsed.items() if table}


def test_read_quote_files(spark, data_dir):
    assert_same_rows(
        ingestion.read_quote_files(spark, data_dir), _read_numbered_lines(data_dir)
    )


def test_zip_lines(spark, data_dir):
    assert_same_rows(
        steps.zip_lines(spark, data_dir), _read_numbered_lines(data_dir, ["zip"])
    )


def test_compare_years(spark, data_dir):
    connection = _connect_with_quote_lines(_read_numbered_lines(data_dir))
    assert_matches_sql(
        comparisons.compare_years(spark, data_dir), connection, YEAR_COMPARISON_SQL
    )


def test_archives_to_top_returns(spark, data_dir):
    connection = _connect_with_quote_lines(_read_numbered_lines(data_dir, ["zip"]))
    ranked_df = ingestion.archives_to_top_returns(spark, data_dir)
    assert_matches_sql(ranked_df, connection, STREAM_SCREENED_TOP_SQL)


def test_archives_to_commentary(spark, data_dir):
    connection = _connect_with_quote_lines(_read_numbered_lines(data_dir, ["zip"]))
    stats = pa.table(connection.sql(YEAR_STATS_SQL)).to_pylist()
    expected = []
    for setting_id, *screen_params in read_table_rows(data_dir, "screen_settings"):
        for kind, report_lines in brute_force.build_report_lines(
            stats, *screen_params
        ).items():
            comment = " ".join(
                " ".join(report_lines).split()[: 200 if kind == "ranking" else 300]
            )
            expected.append(
                (setting_id, kind, len(report_lines), "\n".join(report_lines), comment)
            )
    assert_same_rows(estimates.archives_to_commentary(spark, data_dir), expected)


def test_archives_to_bars(spark, data_dir):
    sql = f"""
        SELECT strftime(trade_date, '%Y%m%d') AS data, bdi_code AS bdi, ticker, open AS abertura,
            high AS maxima, low AS minima, close AS preco_fechamento, quantity::DOUBLE AS volume
        FROM ({QUOTES_SQL})"""
    connection = _connect_with_quote_lines(_read_numbered_lines(data_dir, ["zip"]))
    assert_matches_sql(bars.archives_to_bars(spark, data_dir), connection, sql)


def test_stream_quote_file_ingest(spark, data_dir):
    sql = f"""
        SELECT line_id >> 32 AS file_id, line_id & 4294967295 AS line_no, trade_date, ticker, close,
            trades, quantity
        FROM ({QUOTES_SQL})"""
    connection = _connect_with_quote_lines(_read_numbered_lines(data_dir))
    assert_matches_sql(
        streams.stream_quote_file_ingest(spark, data_dir), connection, sql
    )


def test_resumable_file_load(spark, data_dir):
    sql = f"""
        SELECT line_id >> 32, count(*), count(day), min(day), max(day)
        FROM (SELECT *, if(close IS NULL, NULL, trade_date) AS day FROM ({QUOTES_SQL}))
        GROUP BY 1"""
    stats_rows = (
        _connect_with_quote_lines(_read_numbered_lines(data_dir)).sql(sql).fetchall()
    )
    stats_by_file = {file_id: stats for file_id, *stats in stats_rows}
    expected = []
    for file_id, path, received_at, content in read_table_rows(data_dir, "quote_files"):
        lines = brute_force.read_file_lines(path, content)
        status = ("unreadable", 0) if lines is None else ("loaded", len(lines))
        run_no = 1 if received_at < datetime(2025, 7, 1, tzinfo=UTC) else 2
        quote_stats = stats_by_file.get(file_id, (0, 0, None, None))
        expected.append(
            (file_id, brute_force.file_kind(path), *status, *quote_stats, run_no)
        )
    assert_same_rows(ingestion.resumable_file_load(spark, data_dir), expected)


def test_extract_archive_members(spark, data_dir):
    expected = [
        (archive_id, member_no, name, status)
        + (
            (None, None)
            if data is None
            else (len(data), hashlib.sha256(data).hexdigest())
        )
        for archive_id, _, content in read_table_rows(data_dir, "export_archives")
        for member_no, name, status, data in brute_force.members(content) or []
    ]
    assert_same_rows(exports.extract_archive_members(spark, data_dir), expected)


def test_zip_to_parquet(spark, data_dir):
    expected, null_fields = [], (None,) * 4
    for archive_id, _, content in read_table_rows(data_dir, "export_archives"):
        members = brute_force.members(content)
        delimited_members = [
            m for m in members or [] if m[1].lower().endswith((".csv", ".txt"))
        ]
        if not delimited_members:
            status = "unreadable" if members is None else "no_tables"
            expected.append((archive_id, 0, None, status, *null_fields))
        for member_no, name, _, data in delimited_members:
            outcome = ("failed", *null_fields)
            if table := brute_force.parse_table(data):
                dialect = (
                    brute_force.detect_encoding(data),
                    brute_force.detect_delimiter(data)[0],
                )
                outcome = ("converted", *dialect, table.header, len(table.columns[0]))
            expected.append((archive_id, member_no, name, *outcome))
    assert_same_rows(exports.zip_to_parquet(spark, data_dir), expected)


def test_detect_export_encoding(spark, data_dir):
    def profile_encoding(content):
        is_decodable = brute_force.decode_content(content) is not None
        return (
            brute_force.detect_encoding(content),
            content.startswith(BOM_UTF8),
            is_decodable,
        )

    expected = [
        (file_id, *((None,) * 3 if content is None else profile_encoding(content)))
        for file_id, _, content in read_table_rows(data_dir, "export_files")
    ]
    assert_same_rows(exports.detect_export_encoding(spark, data_dir), expected)


def test_detect_export_delimiter(spark, data_dir):
    expected = [
        (
            file_id,
            *(
                (None, None)
                if content is None
                else brute_force.detect_delimiter(content)
            ),
        )
        for file_id, _, content in read_table_rows(data_dir, "export_files")
    ]
    assert_same_rows(exports.detect_export_delimiter(spark, data_dir), expected)


def test_delimited_to_parquet(spark, data_dir, tables):
    expected = []
    for file_id, table in tables.items():
        for column_no, (name, values) in enumerate(zip(table.header, table.columns), 1):
            column_type = brute_force.infer_column_type(values)
            numbers = [
                float(value) for value in values if value and column_type != "other"
            ]
            min_max = min(numbers, default=None), max(numbers, default=None)
            counts = len(values), values.count(None)
            expected.append((file_id, column_no, name, column_type, *counts, *min_max))
    assert_same_rows(exports.delimited_to_parquet(spark, data_dir), expected)


def test_resolve_price_columns(spark, data_dir, tables):
    expected = []
    for file_id, table in tables.items():
        column_names = [
            None if index is None else table.header[index] for index in table.roles()
        ]
        expected.append((file_id, *column_names, None not in column_names[:2]))
    assert_same_rows(exports.resolve_price_columns(spark, data_dir), expected)


def test_export_file_returns(spark, data_dir, tables):
    expected = [
        (file_id, *row)
        for file_id in tables
        for row in brute_force.compute_table_returns(tables[file_id])
    ]
    assert_same_rows(exports.export_file_returns(spark, data_dir), expected)


def test_exports_to_price_table(spark, data_dir, tables):
    sources = {("file", file_id, 0): table for file_id, table in tables.items()}
    for archive_id, _, content in read_table_rows(data_dir, "export_archives"):
        for member_no, name, _, data in brute_force.members(content) or []:
            if name.lower().endswith((".csv", ".txt")):
                sources["archive", archive_id, member_no] = brute_force.parse_table(
                    data
                )
    counts, expected = Counter(), {}
    for source_key in sorted(sources):
        for ticker, day, price in brute_force.extract_dated_prices(sources[source_key]):
            counts[ticker, day] += 1
            expected[ticker, day] = ticker, day, price, counts[ticker, day], *source_key
    assert_same_rows(exports.exports_to_price_table(spark, data_dir), expected.values())


def test_watchlist_refresh(spark, data_dir):
    sql = f"""
        SELECT DISTINCT ticker,
            first(ticker) OVER (PARTITION BY lineage ORDER BY trade_date DESC, line_id DESC)
        FROM ({USABLE_QUOTES_SQL}) JOIN ({TICKER_LINEAGE_RETURNS_SQL}) USING (ticker)
        WHERE market_type = '010'"""
    latest_by_ticker = dict(connect_duckdb(data_dir).sql(sql).fetchall())
    expected = []
    for list_id, doc in read_table_rows(data_dir, "watchlist_docs"):
        saved_tickers = brute_force.parse_tickers(doc)
        refreshed_tickers = list(
            dict.fromkeys(
                latest_by_ticker.get(ticker, ticker) for ticker in saved_tickers
            )
        )
        renamed_count = sum(
            latest_by_ticker.get(ticker, ticker) != ticker for ticker in saved_tickers
        )
        dropped_count = len(saved_tickers) - len(refreshed_tickers)
        expected.append(
            (
                list_id,
                refreshed_tickers,
                renamed_count,
                dropped_count,
                brute_force.is_malformed(doc),
            )
        )
    assert_same_rows(watchlists.watchlist_refresh(spark, data_dir), expected)


def test_watchlist_update_and_history(spark, data_dir):
    inputs = (
        read_table_rows(data_dir, f"watchlist_{name}") for name in ("docs", "requests")
    )
    expected_watchlists, expected_history = brute_force.replay_requests(*inputs)
    assert_same_rows(watchlists.watchlist_update(spark, data_dir), expected_watchlists)
    assert_same_rows(watchlists.watchlist_history(spark, data_dir), expected_history)


def test_clipped_return_outliers(spark, data_dir):
    sql = f"SELECT ticker, trade_date, return_pct FROM ({DAILY_RETURNS_SQL})"
    returns = defaultdict(list)
    for ticker, day, return_pct in connect_duckdb(data_dir).sql(sql).fetchall():
        if return_pct is not None:
            returns[ticker].append((day, return_pct))
    expected = [
        (key, *row)
        for key in returns
        for row in brute_force.find_sigma_outliers(returns[key])
    ]
    assert_same_rows(series.clipped_return_outliers(spark, data_dir), expected)
