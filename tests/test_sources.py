"""Test that readers return the same rows regardless of storage, input splits or block size."""

from __future__ import annotations

import csv
import errno
import io
import random
import tracemalloc
import zipfile
from datetime import date
from unittest.mock import Mock

import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from quotemill.sources import landing
from quotemill.sources.archives import member_blocks, member_chunks
from quotemill.sources.bars import read_bars, read_csv_lines
from quotemill.sources.delimited import parse_files
from quotemill.sources.landing import iter_line_blocks, read_landing, reading
from quotemill.sources.lines import read_parquet_lines, read_text_lines
from quotemill.sources.quote_files import file_lines, unpack_files
from quotemill.sources.record_blocks import file_blocks, record_blocks
from quotemill.sources.watchlists import (
    parse_documents,
    read_documents,
    read_json_documents,
)
from tests import brute_force
from tests.awkward_tables import generate_delimited_contents
from tests.support import (
    assert_same_rows,
    make_df,
    make_parquet_bytes,
    collect_rows,
    settings,
    read_table_rows,
)


@search_settings(database=None, deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"\r", b"\n", b"\x85"])).map(b"".join),
    st.integers(1, 9),
)
def test_blocks_end_on_line_boundaries(content, block_bytes):
    blocks = list(iter_line_blocks(io.BytesIO(content), block_bytes))
    assert b"".join(blocks) == content
    assert [
        line for block in blocks for line in block.splitlines()
    ] == content.splitlines()


@pytest.mark.parametrize(
    "max_inline_bytes", [0, 2**20], ids=["opened_by_tasks", "inline"]
)
def test_reads_mixed_format_directory_in_small_blocks(
    spark, awkward_folder, tmp_path, max_inline_bytes
):
    expected_lines, expected_unreadable = [], []
    for file_id, name, _, content in read_table_rows(awkward_folder, "quote_files"):
        if content is not None:
            path = tmp_path / f"entrega nº {file_id}" / name
            path.parent.mkdir()
            path.write_bytes(content)
            parsed_lines = brute_force.read_file_lines(name, content)
            expected_lines += [
                (f"file:{path}", *numbered_line)
                for numbered_line in enumerate(parsed_lines or [], 1)
            ]
            expected_unreadable += [(f"file:{path}",)] if parsed_lines is None else []
    files_df = read_landing(spark, str(tmp_path), max_inline_bytes=max_inline_bytes)
    unpacked = unpack_files(files_df, block_bytes=3000)
    assert_same_rows(unpacked.lines, expected_lines)
    assert_same_rows(unpacked.unreadable().select("file_path"), expected_unreadable)
    assert_same_rows(file_lines(files_df, block_bytes=3000), expected_lines)
    expected_2024 = [row for row in expected_lines if row[2].startswith("012024")]
    assert_same_rows(
        unpack_files(files_df, [2024], block_bytes=3000).lines, expected_2024
    )


def test_reads_hidden_and_empty_files_but_skips_spark_markers(spark, tmp_path):
    landing_dir = tmp_path / "a+b 100%"
    uploads = ["a.txt", "_b.txt", "_late/c.txt", "x/y/.d.txt", "_e=f.txt"]
    for name in [*uploads, "_SUCCESS", "_temporary/0/part-00000"]:
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_text(name)
    (landing_dir / "x/zero+1 %.zip").touch()
    unpacked = unpack_files(read_landing(spark, str(landing_dir)))
    assert_same_rows(
        unpacked.lines, [(f"file:{landing_dir / name}", 1, name) for name in uploads]
    )
    assert collect_rows(unpacked.unreadable().select("file_id")) == [
        (f"file:{landing_dir}/x/zero+1 %.zip",)
    ]
    assert (
        file_lines(read_landing(spark, str(landing_dir / "_b.txt"))).first().line
        == "_b.txt"
    )


@pytest.mark.parametrize(
    "read", [file_lines, member_chunks, member_blocks, file_blocks]
)
def test_unreachable_storage_fails_job(spark, read):
    schema = "file_id long, archive_id long, file_path string, location string"
    files_df = spark.createDataFrame([(1, 1, "a.zip", "nowhere://store/a.zip")], schema)
    with pytest.raises(
        PythonException, match="StorageError: Could not fetch nowhere://store"
    ):
        read(files_df).collect()


def test_reads_large_files_from_hadoop_only_filesystem(spark, tmp_path, monkeypatch):
    (tmp_path / "small.txt").write_text("a")
    (tmp_path / "large.txt").write_text("b\nc\n")
    monkeypatch.setattr(landing, "MAX_INLINE_BYTES", 2)
    with settings(spark, {"fs.viewfs.mounttable.uploads.link./in": tmp_path.as_uri()}):
        lines_df = file_lines(read_landing(spark, "viewfs://uploads/in"))
        assert_same_rows(
            lines_df.select("line_no", "line"), [(1, "a"), (1, "b"), (2, "c")]
        )


def test_storage_error_during_read_is_not_treated_as_corruption(monkeypatch):
    failing_file = Mock(
        **{"size.return_value": 100, "read_at.side_effect": OSError("timed out")}
    )
    filesystem = Mock(**{"open_input_file.return_value": failing_file})
    monkeypatch.setattr(
        landing, "task_filesystem", lambda location: (filesystem, location)
    )
    with pytest.raises(landing.StorageError, match="timed out"), reading():
        zipfile.ZipFile(landing.open_file({"location": "a.zip"}))


def test_disk_error_is_not_treated_as_corruption():
    with pytest.raises(OSError, match="disk"), reading():
        raise OSError(errno.EIO, "disk")


def test_text_reader_preserves_accents_and_order_across_splits(spark, tmp_path):
    lines = [f"{index} ação\x85" for index in range(500)]
    (tmp_path / "quotes.txt").write_bytes("\r\n".join(lines).encode("latin-1"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines_df = read_text_lines(spark, str(tmp_path))
        assert lines_df.rdd.getNumPartitions() > 5
        assert [row.line for row in lines_df.orderBy("line_id").collect()] == lines


@pytest.mark.parametrize("read", [read_text_lines, read_csv_lines, read_json_documents])
def test_readers_log_skipped_hidden_files(spark, tmp_path, caplog, read):
    for name in ("a.txt", "_b.txt", "_SUCCESS"):
        (tmp_path / name).write_text("{}")
    assert read(spark, str(tmp_path)).count() == 1
    assert "_b.txt isn't read" in caplog.text and "_SUCCESS" not in caplog.text


def test_parquet_reader_accepts_any_column_name_and_orders_by_file_and_row(
    spark, tmp_path
):
    (tmp_path / "2.parquet").write_bytes(
        make_parquet_bytes(**{"00HEAD.2025 `x`": ["a"], "n": [1]})
    )
    (tmp_path / "1.parquet").write_bytes(
        make_parquet_bytes(**{"00HEAD.2025 `x`": ["c"], "n": [2]})
    )
    lines_df = read_parquet_lines(spark, str(tmp_path)).orderBy("line_id")
    assert [row.line for row in lines_df.collect()] == ["c", "a"]
    with pytest.raises(ValueError, match="No column of raw lines"):
        read_parquet_lines(spark, str(tmp_path), "raw")


@pytest.mark.parametrize(
    "read", [read_parquet_lines, read_text_lines, read_landing, read_bars]
)
def test_missing_input_error_includes_path(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read(spark, str(tmp_path / "nowhere"))


@pytest.mark.parametrize(
    "days",
    [
        ["20241231", "20250102"],
        [20241231, 20250102],
        [date(2024, 12, 31), date(2025, 1, 2)],
    ],
)
def test_read_bars_filters_by_year_for_any_date_type(spark, tmp_path, days):
    path = tmp_path / "bars.parquet"
    path.write_bytes(
        make_parquet_bytes(data=days, ticker=["A", "B"], preco_fechamento=[1.0, 2.0])
    )
    assert collect_rows(read_bars(spark, str(path), 2025)) == [
        (date(2025, 1, 2), "B", 2.0)
    ]


def test_parse_files_preserves_all_records_with_small_blocks(spark):
    contents = generate_delimited_contents(random.Random(5))
    files_df = make_df(
        spark, "export_files", [(n, "x.csv", data) for n, data in enumerate(contents)]
    )
    tables = parse_files(files_df, block_bytes=40)
    rows_by_file = {
        file.file_id: [file.column_names] for file in tables.good_files().collect()
    }
    for file_id, _, records in sorted(collect_rows(tables.blocks)):
        if file_id in rows_by_file:
            column_count = len(rows_by_file[file_id][0])
            rows_by_file[file_id] += [
                record + [""] * (column_count - len(record)) for record in records
            ]
    assert rows_by_file == {
        file_id: [
            table.header,
            *([value or "" for value in row] for row in zip(*table.columns)),
        ]
        for file_id, content in enumerate(contents)
        if (table := brute_force.parse_table(content))
    }


def _read_blocks(content: bytes, block_bytes: int) -> list[dict]:
    return list(record_blocks(lambda: io.BytesIO(content), block_bytes, None))


@pytest.mark.parametrize(
    "record", [b'A;"see above,"\n', b'A;"one\ntwo\nthree"\n', b'A;5" disk\n']
)
def test_block_size_is_bounded_for_short_records_with_quote_characters(record):
    content = b"ticker;note\n" + record * 50_000
    bodies = [block["body"] for block in _read_blocks(content, 10_000)]
    assert b"".join(bodies) == content and max(map(len, bodies)) <= 20_100


def test_unclosed_quote_is_rejected_without_buffering_entire_file():
    content = b'ticker;note\nA;"never closed\n' + b"B;1\n" * 2_000_000
    tracemalloc.start()
    *_, last_block = _read_blocks(content, 10_000)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert "not closed" in last_block["problem"] and peak_bytes < len(content) / 10


@search_settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from([b"a", b";", b'"', b'"', b"\r", b"\n"])), st.integers(1, 9)
)
def test_record_blocks_match_stdlib_csv_reader(chars, block_bytes):
    def parse_records(data: bytes) -> list[list[str]]:
        lines = io.StringIO(data.decode(), newline="")
        return list(filter(None, csv.reader(lines, delimiter=";", strict=True)))

    content = b"a;b\n" + b"".join(chars)
    blocks = _read_blocks(content, block_bytes)
    if "problem" in blocks[-1]:
        pytest.raises(csv.Error, parse_records, content)
    else:
        assert [
            record for block in blocks for record in parse_records(block["body"])
        ] == parse_records(content)


def test_explicit_encoding_and_delimiter_override_detection(spark):
    files_df = make_df(
        spark, "export_files", [(1, "x.csv", "a,b:€\n1,5:2\n".encode("cp1252"))]
    )
    assert parse_files(files_df, "cp1252", ":").files.first().column_names == [
        "a,b",
        "€",
    ]
    assert "can't decode" in parse_files(files_df, "utf-8").files.first().problem
    with pytest.raises(ValueError, match="delimiter"):
        parse_files(files_df, delimiter="ab")
    with pytest.raises(ValueError, match="encoding"):
        parse_files(files_df, encoding="klingon")


def test_reads_json_files_as_watchlists_and_ignores_missing_file(spark, tmp_path):
    documents = {
        "ana": '{\n "tickers": ["B", 7, "A"]\n}',
        "new": "{}",
        "cut": '{"tickers": ["A"',
    }
    for name, document in documents.items():
        (tmp_path / f"{name}.json").write_text(document)
    watchlists_df = parse_documents(read_documents(spark, str(tmp_path))).drop("doc")
    assert_same_rows(
        watchlists_df,
        [("ana", ["B", "A"], False), ("new", [], False), ("cut", [], True)],
    )
    assert read_json_documents(spark, str(tmp_path / "nobody.json")).isEmpty()


def test_parse_documents_validates_single_object_and_tickers_array(spark):
    # The documents are deliberately malformed or unusual. An expected value of None means malformed.
    cases = {
        '{"tickers":["A",{"a":1,"a":2},"B"]}': ["A", "B"],
        '{"tickers":["$1", "", "\\"\\u00e9\\\\", 7, "7", ["C"], null]}': [
            "$1",
            "",
            '"é\\',
            "7",
        ],
        '{"tickers":["A"],"tickers":["B"]}': ["B"],
        ' {"end": 0, "x": {"tickers": ["A"]}}\n': [],
        None: [],
        **dict.fromkeys(
            ["null", "", "7", '"x"', "[]", "{},{}", '{"tickers":null}'], None
        ),
        **dict.fromkeys(
            ['{"tickers":"[]"}', '{"tickers":["A",]}', '{"tickers":["A'], None
        ),
        '{"tickers":["A"]},{"_end":1}] junk': None,
        '{"tickers":["A"]},{"end":0}] junk': None,
    }
    documents_df = make_df(spark, "watchlist_docs", enumerate(cases))
    expected = [(doc, tickers or [], tickers is None) for doc, tickers in cases.items()]
    assert_same_rows(parse_documents(documents_df).drop("list_id"), expected)
