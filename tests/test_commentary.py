"""Tests that report comments are generated and stored, and that model failures drop no reports."""

from __future__ import annotations

import io
import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from quotemill import cli
from quotemill.jobs import commentary as jobs
from quotemill.models import commentary
from tests.support import (
    assert_same_rows,
    make_parquet_bytes,
    make_quote_line,
    read_output_text,
    make_zip,
)


@pytest.fixture
def archive(tmp_path) -> str:
    closes = {"20240102": 1000, "20240103": 500, "20250102": 1000, "20250103": 1100}
    lines = "\n".join(make_quote_line("A", day, close) for day, close in closes.items())
    (tmp_path / "quotes.zip").write_bytes(
        make_zip({"quotes.txt": lines.encode("latin-1")})
    )
    return str(tmp_path / "quotes.zip")


def test_generates_comments_for_saved_reports(spark, archive, tmp_path):
    prices_path = tmp_path / "prices.parquet"
    output_dir = str(tmp_path / "run")
    prices_path.write_bytes(make_parquet_bytes(papel=["B", "B"], fech=[1.0, 3.0]))
    cases = {
        "A: -50.00% -> 10.00%": ["compare-years", archive, archive, output_dir]
        + ["--year-a", "2024", "--year-b", "2025", "--min-days", "2"],
        "B: 200.00%": [
            "any-schema-top-returns",
            str(prices_path),
            "--output-dir",
            output_dir,
        ],
    }
    for expected_comment, command in cases.items():
        assert cli.main(command) == 0
        paths = str(tmp_path / "run/report"), output_dir
        assert (
            cli.main(["comment", *paths, "--model", "echo", "--max-tokens", "4"]) == 0
        )
        (row,) = pq.read_table(tmp_path / "run/comments").to_pylist()
        assert (
            row["comment"] == json.loads(row["raw_reply"])["text"] == expected_comment
        )
    assert jobs.comment(spark, *paths).rows.first().status == "skipped"


def test_archives_to_commentary_applies_custom_thresholds(spark, archive, tmp_path):
    output_dir = tmp_path / "out"
    result = jobs.archives_to_commentary(
        spark, archive, str(output_dir), 2024, 2025, min_days=2
    )
    movers_line = "A: -50.00% -> 10.00% (delta 60.00%), volA=200, volB=200"
    expected = [
        (0, "ranking", 1, "A: 10.00%", None),
        (0, "movers", 1, movers_line, None),
    ]
    assert_same_rows(result.rows, expected)
    report = read_output_text(output_dir / "reports/setting_id=0/kind=movers")
    assert report.startswith("Top 1:") and "days_count >= 2" in report
    assert read_output_text(output_dir / "listed/setting_id=0/kind=ranking").startswith(
        "rank,ticker,"
    )


@pytest.mark.parametrize(
    ("name", "url"), [("small", None), (None, "https://model.invalid")]
)
def test_resolve_model_requires_both_name_and_endpoint(name, url):
    with pytest.raises(ValueError, match="Name both"):
        commentary.resolve_model(name, url)


def test_model_failures_are_retried_without_dropping_reports(spark, tmp_path):
    # Stub model with canned replies and simulated timeouts.
    def stub_model(prompt, max_tokens, call_counts=Counter()):
        call_counts[prompt] += 1
        if "down" in prompt or ("flaky" in prompt and call_counts[prompt] == 1):
            raise TimeoutError("no answer")
        return commentary.Reply("Check for a split.", "{}")

    rows = [(name, f"Top 1\n\n{name}: 1.00%", 9) for name in ("fine", "flaky", "down")]
    reports_df = spark.createDataFrame(
        rows, "report_id string, report string, max_tokens int"
    )
    comments_df = jobs.generate_report_comments(
        reports_df, stub_model, str(tmp_path), pause_seconds=0
    )
    assert_same_rows(
        comments_df.select("report", "status", "comment", "error", "attempts"),
        [
            ("Top 1\n\nfine: 1.00%", "commented", "Check for a split.", None, 1),
            ("Top 1\n\nflaky: 1.00%", "commented", "Check for a split.", None, 2),
            ("Top 1\n\ndown: 1.00%", "failed", None, "TimeoutError: no answer", 3),
        ],
    )


def test_reports_are_stored_as_skipped_without_model(spark, awkward_folder, tmp_path):
    lines_path, bars_path = (
        f"{awkward_folder}/{name}.parquet" for name in ("quote_lines", "daily_bars")
    )
    result = jobs.model_commentary(
        spark, lines_path, str(tmp_path), 2024, 2025, bars_path=bars_path
    )
    rows = result.rows.collect()
    assert {"liquid-2025", "movers", "bars-highest"} <= {row.report_id for row in rows}
    assert all(row.status == "skipped" and row.report for row in rows)


def test_chat_endpoint_sends_prompt_and_api_key(monkeypatch):
    # The URL, API key and response are fake; no network request is made.
    response_body = json.dumps({"choices": [{"message": {"content": "Fine."}}]})
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        return io.BytesIO(response_body.encode())

    monkeypatch.setattr(commentary.request, "urlopen", fake_urlopen)
    monkeypatch.setenv(commentary.API_KEY_ENV_VAR, "not-a-key")
    reply = commentary.ChatEndpoint("https://model.invalid/chat", "small")("Why?", 9)
    assert reply == commentary.Reply("Fine.", response_body)
    assert json.loads(requests[0].data)["messages"] == [
        {"role": "user", "content": "Why?"}
    ]
    assert requests[0].get_header("Authorization") == "Bearer not-a-key"
