"""Tests for job outputs, rerun behavior and the command-line interface."""

from __future__ import annotations

import csv
import io
import json
import re

import pyarrow.parquet as pq
import pytest

from quotemill import cli
from quotemill.jobs import bars, comparisons, exports, ingestion, rankings, watchlists
from quotemill.sinks.files import write_parquet
from quotemill.sources.archives import member_chunks
from tests import brute_force
from tests.support import (
    FIXED_TIMESTAMP,
    assert_same_rows,
    make_df,
    make_line_rows,
    make_lines_df,
    make_parquet_bytes,
    make_quote_line,
    collect_rows,
    read_table_rows,
    write_table,
    read_output_text,
    make_zip,
)


def _make_year_lines(year: int, **last_closes: int) -> list[str]:
    """Build ten days of quote lines per ticker, closing at 10.00 on all but the last day."""
    return [
        make_quote_line(ticker, f"{year}01{day}", last_close if day == 19 else 1000)
        for day in range(10, 20)
        for ticker, last_close in last_closes.items()
    ]


def _make_archive(lines: list[str]) -> bytes:
    return make_zip({"QUOTES.TXT": "\r\n".join(lines).encode("latin-1")})


def _read_csv_rows(directory) -> list[dict]:
    parts = sorted(directory.glob("part-*"))
    return [
        row
        for part in parts
        for row in csv.DictReader(io.StringIO(part.read_text("utf-8")))
    ]


def _read_json_rows(directory) -> list[dict]:
    parts = sorted(directory.glob("part-*"))
    return [
        json.loads(line) for part in parts for line in part.read_bytes().splitlines()
    ]


@pytest.fixture
def raw_lines(tmp_path) -> str:
    path = tmp_path / "raw.parquet"
    path.write_bytes(
        make_parquet_bytes(
            anything=["00HEAD", *_make_year_lines(2025, ÇA=1500, B=1234, C=500)]
        )
    )
    return str(path)


def test_screened_top_returns_cli_overwrites_own_outputs_on_rerun(
    spark, raw_lines, tmp_path, capsys
):
    output_dir = tmp_path / "out"
    command = ["screened-top-returns", raw_lines, str(output_dir), "--year", "2025"]
    assert cli.main(command) == 0
    body = "\n\nÇA: 50.00%\nB: 23.40%\nC: -50.00%\n"
    assert capsys.readouterr().out.endswith(body) and read_output_text(
        output_dir / "report"
    ).endswith(body)

    (output_dir / "notes.txt").write_text("mine")
    assert cli.main([*command, "--top-n", "1"]) == 0
    assert [
        (row["rank"], row["ticker"]) for row in _read_csv_rows(output_dir / "ranking")
    ] == [("1", "ÇA")]
    assert read_output_text(output_dir / "report").endswith("\n\nÇA: 50.00%\n")
    assert (output_dir / "notes.txt").read_text() == "mine"


def test_cli_reports_invalid_input(spark, tmp_path, capsys):
    (tmp_path / "junk.parquet").write_text("not Parquet")
    assert cli.main(["active-top-returns", str(tmp_path / "nowhere")]) == 1
    assert cli.main(["any-schema-top-returns", str(tmp_path / "junk.parquet")]) == 1
    assert cli.main(["query", "everything", str(tmp_path)]) == 1
    stderr = capsys.readouterr().err
    assert re.search(
        "(?s)Input not found.*not readable as Parquet.*Unknown query", stderr
    )


@pytest.mark.parametrize("command", cli.discover_commands())
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"quotemill {command}" in capsys.readouterr().out


def test_write_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="thesis.txt"):
        write_parquet(spark.range(1), str(tmp_path))
    assert (tmp_path / "thesis.txt").read_text() == "mine"


@pytest.mark.parametrize(
    "name", ["thesis.txt", "_notes", "part-one.txt", "id=0/thesis.txt"]
)
def test_overwrite_rejects_existing_output_with_unrelated_file(spark, tmp_path, name):
    df = spark.range(1).selectExpr("id", "id AS value")
    write_parquet(df, str(tmp_path), ["id"])
    (tmp_path / name).write_text("mine")
    with pytest.raises(FileExistsError, match=name):
        write_parquet(df, str(tmp_path), ["id"])
    assert (tmp_path / name).read_text() == "mine"


@pytest.mark.parametrize(
    ("source", "output"), [("quotes", "."), ("quotes/year=1", "."), ("raw", "raw/out")]
)
def test_rejects_overlapping_input_and_output_paths(spark, tmp_path, source, output):
    lines_df = write_parquet(
        make_lines_df(spark, [make_quote_line()]), str(tmp_path / source)
    )
    for input_pattern in (source, f"?{source[1:]}"):
        with pytest.raises(ValueError, match="overlaps the input"):
            ingestion.decode_quotes(
                spark, str(tmp_path / input_pattern), str(tmp_path / output)
            )
    assert lines_df.count() == 1


def test_query_command_retains_all_job_outputs(spark, data_root, tmp_path):
    command = [
        "query",
        "zip_to_parquet",
        str(data_root / "sf0.001"),
        "--output-dir",
        str(tmp_path),
    ]
    assert cli.main(command) == 0
    converted_count = (
        pq.read_table(tmp_path / "zip_to_parquet")["status"]
        .to_pylist()
        .count("converted")
    )
    assert (
        len(list((tmp_path / "member-tables/tables").rglob("*.parquet")))
        == converted_count
        > 0
    )


def test_failed_conversion_leaves_no_success_marker(spark, tmp_path, monkeypatch):
    def fail_write(*_):
        raise OSError("stopped on purpose")

    (tmp_path / "a.csv").write_text("n\n1\n")
    paths = (str(tmp_path / "a.csv"), str(tmp_path / "out"))
    tables_dir = tmp_path / "out/tables"
    exports.delimited_to_parquet(spark, *paths)
    assert (tables_dir / "_SUCCESS").exists()
    monkeypatch.setattr("quotemill.sinks.typed_tables._write_parts", fail_write)
    with pytest.raises(Exception, match="stopped on purpose"):
        exports.delimited_to_parquet(spark, *paths)
    assert list(tables_dir.iterdir()) == []


def test_full_ranking_is_sorted_across_part_files(scattered, awkward_folder, tmp_path):
    path = str(awkward_folder / "quote_lines.parquet")
    result = rankings.rank_all_returns(
        scattered, path, output_dir=str(tmp_path), preview=2
    )
    ranks = [int(row["rank"]) for row in _read_csv_rows(tmp_path / "ranking")]
    assert ranks == list(range(1, result.rows.count() + 1))
    assert len(list((tmp_path / "ranking").glob("part-*"))) > 1
    assert result.report.first().row_count == 2
    total_lines = sum(
        int(row["line_count"]) for row in _read_csv_rows(tmp_path / "record_types")
    )
    assert total_lines == len(read_table_rows(awkward_folder, "quote_lines"))


def test_report_counts_every_record_type(spark, tmp_path):
    path = tmp_path / "raw.parquet"
    path.write_bytes(
        make_parquet_bytes(line=[f"{record_type:02}" for record_type in range(100)])
    )
    header = rankings.rank_all_returns(spark, str(path)).report.first().header
    assert all(f"'{record_type:02}': 1" in header for record_type in range(100))


def test_archive_ranking_and_top_movers_apply_custom_thresholds(spark, tmp_path):
    archive = tmp_path / "all.zip"
    output_dir = tmp_path / "out"
    archive.write_bytes(
        _make_archive([make_quote_line("A", f"{year}0102") for year in (2024, 2025)])
    )
    result = ingestion.archives_to_top_returns(
        spark, str(archive), str(output_dir), min_days=1
    )
    paths = str(output_dir / "lines"), str(tmp_path / "movers")
    assert result.rows.count() == 2
    assert (
        comparisons.top_movers(spark, *paths, 2024, 2025, min_days=1).rows.count() == 1
    )


def test_compare_years_accepts_archive_and_directory_inputs(spark, tmp_path):
    archive_a = tmp_path / "A.ZIP"
    dir_b = tmp_path / "b"
    output_dir = tmp_path / "out"
    archive_a.write_bytes(_make_archive(_make_year_lines(2024, BOTH=600, GONE=1000)))
    dir_b.mkdir()
    (dir_b / "b.parquet").write_bytes(
        make_parquet_bytes(raw=_make_year_lines(2025, BOTH=1500, NEW=1000))
    )
    (dir_b / "cut.zip").write_bytes(b"PK")
    paths = str(archive_a), str(dir_b), str(output_dir)
    comparisons.compare_years(spark, *paths, label_a="old", label_b="1.new")
    rows = _read_csv_rows(output_dir / "comparison")
    returns = {
        row["ticker"]: (row["return_pct_old"], row["return_pct_1.new"]) for row in rows
    }
    assert returns == {
        "BOTH": ("-40.0", "50.0"),
        "GONE": ("0.0", ""),
        "NEW": ("", "0.0"),
    }
    assert [row["abs_delta"] for row in _read_csv_rows(output_dir / "ranking")] == [
        "90.0"
    ]
    expected_line = "BOTH: -40.00% -> 50.00% (delta 90.00%), volA=1000, volB=1000\n"
    assert read_output_text(output_dir / "report").endswith(expected_line)
    assert "cut.zip" in read_output_text(output_dir / "unreadable")
    with pytest.raises(ValueError, match="distinct labels"):
        comparisons.compare_years(spark, *paths, label_a="x", label_b="X")


def test_ranking_jobs_accept_archive_job_outputs(spark, tmp_path):
    archive = tmp_path / "all.zip"
    output_dir = tmp_path / "out"
    invalid_date_line = make_quote_line(day="20250230")
    archive.write_bytes(
        _make_archive(
            [
                *_make_year_lines(2024, A=2000),
                *_make_year_lines(2025, A=500),
                invalid_date_line,
            ]
        )
    )
    expected = collect_rows(
        ingestion.archives_to_top_returns(spark, str(archive), str(output_dir)).rows
    )
    actual_df = rankings.yearly_top_returns(
        spark, str(output_dir / "lines"), str(output_dir)
    ).rows
    assert_same_rows(actual_df, expected)

    bars.archives_to_bars(spark, str(archive), str(output_dir))
    assert len(list((output_dir / "bars").glob("trade_year=*"))) == 3
    bars_path = str(output_dir / "bars")
    result = bars.cross_year_ranking(
        spark, bars_path, f"{bars_path}/trade_year=2025", year_a=2024
    )
    assert collect_rows(result.rows.select("price_a", "price_b", "return_pct")) == [
        (20.0, 5.0, -75.0)
    ]
    assert result.report.first().body.splitlines()[-1].endswith("|      -75.0")


def test_decoded_and_raw_inputs_produce_same_ranking(spark, awkward_folder, tmp_path):
    raw_path = str(awkward_folder / "quote_lines.parquet")
    decoded_path = str(tmp_path / "quotes")
    ingestion.decode_quotes(spark, raw_path, str(tmp_path))
    assert_same_rows(
        rankings.active_top_returns(spark, decoded_path, year=2024).rows,
        rankings.active_top_returns(spark, raw_path, year=2024).rows,
    )
    with pytest.raises(ValueError, match="No column of raw lines"):
        ingestion.decode_quotes(spark, decoded_path, str(tmp_path / "twice"))


def test_quarantine_counts_reconcile_with_input(spark, awkward_folder, tmp_path):
    path = str(awkward_folder / "quote_lines.parquet")
    quarantined_df = ingestion.quarantine_bad_lines(spark, path, str(tmp_path)).rows
    (counts,) = _read_json_rows(tmp_path / "counts")
    assert counts.pop("lines") == sum(counts.values()) == pq.read_table(path).num_rows
    assert counts["bad"] == quarantined_df.count()
    assert counts["accepted"] == pq.read_table(tmp_path / "accepted").num_rows


def test_delimited_to_parquet_preserves_values_and_types(
    spark, awkward_folder, tmp_path
):
    path = str(awkward_folder / "export_files.parquet")
    exports.delimited_to_parquet(
        spark, path, str(tmp_path), block_bytes=600, packed=True
    )
    table_dirs = {
        row["file_id"]: row["folder"] for row in _read_json_rows(tmp_path / "tables")
    }
    failed_ids = {
        row["file_id"]
        for row in _read_json_rows(tmp_path / "failures")
        if row["problem"]
    }
    for file_id, _, content in read_table_rows(awkward_folder, "export_files"):
        table = brute_force.parse_table(content)
        assert (file_id in failed_ids, file_id in table_dirs) == (
            table is None,
            table is not None,
        )
        if table:
            actual = (
                pq.read_table(tmp_path / "tables" / table_dirs[file_id])
                .to_pydict()
                .values()
            )
            expected = [table.typed(index) for index in range(len(table.header))]
            assert repr(list(actual)) == repr(expected)


def test_zip_to_parquet_isolates_members_rejects_path_traversal_and_overwrites(
    spark, tmp_path
):
    archive = tmp_path / "up loads.zip"
    output_dir = tmp_path / "out"

    def convert(members):
        archive.write_bytes(make_zip(members))
        exports.zip_to_parquet(spark, str(archive), str(output_dir))
        parts = sorted((output_dir / "tables").rglob("*.parquet"))
        return [pq.read_table(part).to_pydict() for part in parts]

    members = {"a/x.csv": b"n\n1\n", "b/x.csv": b"n\n2.5\n", "../../x.csv": b"n\n3\n"}
    assert convert(members) == [{"n": [1]}, {"n": [2.5]}]
    assert "../../x.csv" in read_output_text(output_dir / "failures")
    assert sorted(tmp_path.iterdir()) == [output_dir, archive]
    assert convert({"y.txt": b"a;b\nx;1\n"}) == [{"a": ["x"], "b": [1]}]


def test_merges_plain_and_zipped_exports_into_price_table(spark, tmp_path):
    uploads_dir = tmp_path / "uploads"
    output_dir = tmp_path / "out"
    uploads_dir.mkdir()
    members = {
        "x.csv": b"papel;dt;fech\nA;20250102;1\nB;20250102;2\n",
        "y.csv": b"ticker\nA\n",
    }
    (uploads_dir / "z.zip").write_bytes(make_zip(members))
    (uploads_dir / "a.csv").write_text(
        "date,ticker,close\n2025-01-02,A,3\n2025-02-30,A,4\n"
    )
    (uploads_dir / "cut.zip").write_bytes(b"PK")
    prices_df = exports.exports_to_price_table(
        spark, str(uploads_dir), str(output_dir)
    ).rows
    actual_df = prices_df.select("ticker", "price", "record_count", "source")
    assert_same_rows(actual_df, [("A", 3.0, 2, "file"), ("B", 2.0, 1, "archive")])
    errors = {row["problem"] for row in _read_json_rows(output_dir / "failures")}
    assert errors == {"No price or date column", "File is not a zip file"}
    assert pq.read_table(output_dir / "rejected")["reason"].to_pylist() == [
        "No valid trade_date"
    ]


def test_watchlist_refresh_is_idempotent(spark, tmp_path):
    renamed_ticker_lines = [
        make_quote_line("OLD", "20250102", isin="XX1"),
        make_quote_line("NEW", "20250103", isin="XX1"),
    ]
    lines_path = write_table(
        tmp_path, "quote_lines", make_line_rows(renamed_ticker_lines)
    )
    lists_dir = tmp_path / "lists"
    lists_dir.mkdir()
    (lists_dir / "ana.json").write_text('{"tickers": ["OLD", "X", "NEW"]}')
    (lists_dir / "bo.json").write_text("null")
    refreshed_df = watchlists.watchlist_refresh(
        spark, str(lists_dir), lines_path, str(tmp_path / "1")
    ).rows
    assert_same_rows(
        refreshed_df, [("ana", ["NEW", "X"], 1, 1, False), ("bo", [], 0, 0, True)]
    )
    assert _read_json_rows(tmp_path / "1/broken") == [{"list_id": "bo", "doc": "null"}]
    rerun = watchlists.watchlist_refresh(
        spark, f"{tmp_path}/1/lists", lines_path, f"{tmp_path}/2"
    )
    assert_same_rows(
        rerun.rows, [("ana", ["NEW", "X"], 0, 0, False), ("bo", [], 0, 0, False)]
    )


def test_member_chunks_reassemble_to_original_bytes(spark):
    content = bytes(range(256)) * 3
    archives_df = make_df(
        spark, "export_archives", [(1, "a.zip", make_zip({"m": content}))]
    )
    chunks = sorted(
        collect_rows(member_chunks(archives_df, 100).select("chunk_no", "content"))
    )
    assert len(chunks) == 8 and b"".join(chunk for _, chunk in chunks) == content


def test_watchlists_round_trip_and_add_is_idempotent(spark, tmp_path):
    docs = [(1, '{"tickers": ["B", "A", "B"]}'), (2, '{"tickers": ')]
    requests = [
        (1, "add", "C"),
        (1, "remove", "B"),
        (3, "add", 'é"'),
        (1, "watch", "D"),
    ]
    request_rows = [
        (i, list_id, FIXED_TIMESTAMP, verb, ticker)
        for i, (list_id, verb, ticker) in enumerate(requests)
    ]
    requests_path = write_table(tmp_path, "watchlist_requests", request_rows)
    lists_path = write_table(tmp_path, "watchlist_docs", docs)
    statuses = []
    for step, job in enumerate(
        [watchlists.watchlist_add] * 2 + [watchlists.watchlist_remove]
    ):
        outcomes_df = job(
            spark, lists_path, requests_path, str(tmp_path / str(step))
        ).rows
        statuses.append({row.status for row in outcomes_df.collect()})
        lists_path = str(tmp_path / f"{step}/lists")
    assert statuses == [{"added"}, {"already_present"}, {"removed"}]
    saved = {row.pop("list_id"): row for row in _read_json_rows(tmp_path / "2/lists")}
    assert saved == {
        1: {"tickers": ["A", "B", "C"]},
        2: {"tickers": []},
        3: {"tickers": ['é"']},
    }
    assert _read_json_rows(tmp_path / "0/broken") == [
        {"list_id": 2, "doc": '{"tickers": '}
    ]
    assert sorted(pq.read_table(tmp_path / "0/ignored")["verb"].to_pylist()) == [
        "remove",
        "watch",
    ]
    with pytest.raises(ValueError, match="new folder"):
        watchlists.watchlist_update(
            spark, lists_path, requests_path, str(tmp_path / "2")
        )


def test_finds_imported_watchlist_reports_by_name(spark, raw_lines, tmp_path):
    (tmp_path / "ana.json").write_text('{"tickers": ["C", "B", "UNKNOWN"]}')
    output_dir = str(tmp_path / "out")
    watchlists.import_watchlists(spark, str(tmp_path / "ana.json"), output_dir)
    watchlists.watchlist_reports(
        spark, f"{output_dir}/lists", raw_lines, output_dir, 2024, 2025
    )
    (report,) = watchlists.find_reports(spark, output_dir, "ana").collect()
    assert (
        report.ranking
        == "Watchlist ana: best returns of 2025.\n\nB: 23.40%\nC: -50.00%"
    )
