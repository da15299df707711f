"""Test that streaming jobs match their batch results despite late data, a crash and restarts."""

from __future__ import annotations

import shutil

import pytest
from pyspark.errors import StreamingQueryException

from quotemill.plans import streams_sql
from quotemill.streaming import quotes, runner, watchlists
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    make_line_rows,
    make_quote_line,
    read_table_rows,
    write_table,
    read_output_text,
    make_zip,
)


@pytest.fixture
def feed(spark, awkward_folder, tmp_path):
    """Run a job with one file per micro-batch, crash the second just before commit, and restart."""

    def run_with_crash(stream, batch_handler, *args):
        def handle_and_crash(batch_df, load_id):
            batch_handler(batch_df, load_id)
            raise RuntimeError("stopped on purpose")

        runner.run(stream, handle_and_crash, *args)

    def run_job(job, table, *other_inputs, **options):
        first_file, *remaining_files = sorted(
            (awkward_folder / f"{table}.parquet").iterdir()
        )
        landing_dir = tmp_path / "arrivals"
        landing_dir.mkdir()

        def start_job():
            paths = str(landing_dir), *other_inputs, str(tmp_path / "out")
            return job(spark, *paths, files_per_batch=1, **options)

        shutil.copy(first_file, landing_dir)
        start_job()
        for part_file in remaining_files:
            shutil.copy(part_file, landing_dir)
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(f"{job.__module__}.run", run_with_crash)
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                start_job()
        return start_job().rows

    return run_job


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (quotes.stream_ticker_stats, streams_sql.STREAM_TICKER_STATS_SQL),
        (quotes.stream_screened_top, streams_sql.STREAM_SCREENED_TOP_SQL),
        (quotes.stream_distinct_quotes, streams_sql.STREAM_DISTINCT_QUOTES_SQL),
        (quotes.stream_market_totals, streams_sql.STREAM_DAILY_MARKET_TOTALS_SQL),
    ],
    ids=["stats", "top", "distinct", "totals"],
)
def test_quote_line_streams_match_reference_sql(feed, awkward_folder, job, sql):
    assert_matches_sql(feed(job, "quote_lines"), connect_duckdb(awkward_folder), sql)


def test_watchlist_membership(feed, awkward_folder):
    state_df = feed(watchlists.stream_watchlist_membership, "watchlist_requests")
    assert_matches_sql(
        state_df,
        connect_duckdb(awkward_folder),
        streams_sql.STREAM_WATCHLIST_MEMBERSHIP_SQL,
    )


def test_watchlist_alerts(feed, awkward_folder):
    watchlists_path = str(awkward_folder / "watchlist_docs.parquet")
    alerts_df = feed(watchlists.stream_watchlist_alerts, "quote_lines", watchlists_path)
    assert_matches_sql(
        alerts_df,
        connect_duckdb(awkward_folder),
        streams_sql.STREAM_WATCHLIST_ALERTS_SQL,
    )


def test_packed_quote_files(feed, awkward_folder, tmp_path):
    files = read_table_rows(awkward_folder, "quote_files")
    lines_by_file = {
        file_id: brute_force.read_file_lines(path, data)
        for file_id, path, _, data in files
    }
    expected = [
        (file_id, line_no)
        for file_id in lines_by_file
        for line_no, line in enumerate(lines_by_file[file_id] or [], 1)
        if line.startswith("01")
    ]
    ingested_df = feed(quotes.stream_quote_files, "quote_files", packed=True)
    assert_same_rows(ingested_df.select("file_id", "line_no"), expected)
    unreadable_entries = read_output_text(tmp_path / "out/unreadable").splitlines()
    assert len(unreadable_entries) == list(lines_by_file.values()).count(None)


def test_ingests_new_landing_files_and_reports_unreadable_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "out"
    landing_dir.mkdir()
    (landing_dir / "a.zip").write_bytes(
        make_zip({"a.txt": make_quote_line("A").encode("latin-1")})
    )
    quotes.stream_quote_files(spark, str(landing_dir), str(output_dir))
    (landing_dir / "b.txt").write_text(make_quote_line("B"), "latin-1")
    (landing_dir / "cut.zip").write_bytes(b"PK")
    ingested_df = quotes.stream_quote_files(
        spark, str(landing_dir), str(output_dir)
    ).rows
    assert_same_rows(ingested_df.select("ticker"), [("A",), ("B",)])
    assert "cut.zip" in read_output_text(output_dir / "unreadable")

    (landing_dir / "zero.zip").touch()
    (landing_dir / "_c.txt").write_text(make_quote_line("C"), "latin-1")
    quotes.stream_quote_files(spark, str(landing_dir), str(output_dir))
    assert all(
        name in read_output_text(output_dir / "unreadable")
        for name in ("zero.zip", "_c.txt")
    )
    (landing_dir / "_c.txt").rename(landing_dir / "c.txt")
    ingested_df = quotes.stream_quote_files(
        spark, str(landing_dir), str(output_dir)
    ).rows
    assert_same_rows(ingested_df.select("ticker"), [("A",), ("B",), ("C",)])
    assert "_c.txt" not in read_output_text(output_dir / "unreadable")


@pytest.mark.parametrize(
    "job",
    [
        quotes.stream_quote_files,
        quotes.stream_screened_top,
        watchlists.stream_watchlist_membership,
    ],
)
def test_empty_landing_directory_returns_empty_table(spark, tmp_path, job):
    (tmp_path / "landing").mkdir()
    assert (
        job(spark, str(tmp_path / "landing"), str(tmp_path / "out")).rows.collect()
        == []
    )


def test_ticker_without_new_quotes_can_enter_top_n(spark, tmp_path):
    def ingest_and_read_top_line(part_no, lines):
        path = write_table(
            tmp_path,
            "quote_lines",
            make_line_rows(lines, 10 * part_no),
            f"part-{part_no}",
        )
        quotes.stream_screened_top(
            spark, path, str(tmp_path / "out"), min_days=2, top_n=1
        )
        return read_output_text(tmp_path / "out/report").splitlines()[-1]

    first_day_lines = [make_quote_line(ticker, "20250102", 100) for ticker in "AB"]
    second_day_lines = [
        make_quote_line("A", "20250103", 300),
        make_quote_line("B", "20250103", 150),
    ]
    assert (
        ingest_and_read_top_line(1, first_day_lines + second_day_lines) == "A: 200.00%"
    )
    assert (
        ingest_and_read_top_line(2, [make_quote_line("A", "20250106", 0)])
        == "B: 50.00%"
    )
