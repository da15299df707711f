"""Tests that incremental loads produce the same tables when batched, replayed or interrupted."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql.functions import col, lit, pmod

from quotemill import filesystem
from quotemill.jobs import loads
from quotemill.operators.versions import QUOTE_KEY
from quotemill.plans import ingestion_sql, inputs, inputs_sql
from quotemill.sinks.store import AppendStore, MergeStore
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    make_line_rows,
    make_lines_df,
    make_quote_line,
    stopped_before_commit,
    write_table,
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "key int, value string")


@pytest.fixture
def store(spark, tmp_path):
    return MergeStore(spark, str(tmp_path), ["key"], col("key") % 3)


def test_upsert_writes_only_affected_partitions(store, pairs, tmp_path):
    store.upsert("first", pairs((0, "a"), (1, "a"), (4, "a")))
    unaffected_paths = set((tmp_path / "data/part=0").rglob("*"))
    snapshot_df = store.read()
    store.upsert("second", pairs((1, "b"), (2, "b")))
    assert_same_rows(snapshot_df, [(0, "a"), (1, "a"), (4, "a")])
    store.upsert("third", pairs((4, "c")))
    assert_same_rows(store.read(), [(0, "a"), (1, "b"), (2, "b"), (4, "c")])
    assert set((tmp_path / "data/part=0").rglob("*")) == unaffected_paths


def test_upserts_of_varying_size_keep_latest_rows_and_compact_segments(
    store, pairs, tmp_path
):
    rng, expected = random.Random(1), {}
    for load_no, batch_size in enumerate([200, 30, 6, 1, 1, 2, 1, 40, 1]):
        batch = dict.fromkeys(rng.sample(range(0, 750, 3), batch_size), str(load_no))
        store.upsert(str(load_no), pairs(*batch.items()))
        expected |= batch
        assert_same_rows(store.read(), expected.items())
    assert len(list((tmp_path / "data/part=0").glob("slot=*"))) <= 5


def test_small_late_arriving_batch_does_not_rewrite_existing_files(
    spark, data_root, tmp_path
):
    def get_file_mtimes() -> dict:
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}

    lines_df = inputs.lines(spark, data_root / "sf0.01")
    initial_count = loads.merge_quotes(lines_df, str(tmp_path), "all").count()
    initial_mtimes = get_file_mtimes()
    late_df = make_lines_df(
        spark, [make_quote_line("LATE", day) for day in ("20240102", "20250602")], 10**9
    )
    duplicates_df = lines_df.filter(col("line_id") % 7 == 0)
    assert (
        loads.merge_quotes(late_df.union(duplicates_df), str(tmp_path), "late").count()
        == initial_count + 2
    )
    assert initial_mtimes.items() <= get_file_mtimes().items()
    assert (
        spark.read.parquet(
            *map(str, get_file_mtimes().keys() - initial_mtimes.keys())
        ).count()
        == 2
    )


def test_finds_latest_commit_without_directory_listing(
    store, pairs, tmp_path, monkeypatch
):
    store.upsert("first", pairs((1, "a")))
    for commit_no in range(2, 1000):
        (tmp_path / f"commits/{commit_no:010}").touch()
    (tmp_path / "commits/0000001000").write_text(
        (tmp_path / "commits/0000000001").read_text()
    )
    calls, real_exists = [], filesystem.exists
    monkeypatch.setattr(
        filesystem, "exists", lambda *args: calls.append(args) or real_exists(*args)
    )
    monkeypatch.delattr(filesystem, "entries_in")
    assert_same_rows(store.read(), [(1, "a")])
    assert len(calls) < 25


def test_replace_is_atomic_and_keeps_previous_snapshot_readable(store, pairs):
    store.replace("first", pairs((0, "a"), (1, "a")))
    snapshot_df = store.read()
    with stopped_before_commit():
        store.replace("second", pairs((4, "b")))
    assert_same_rows(store.read(), [(0, "a"), (1, "a")])
    store.replace("second", pairs((4, "b")))
    assert_same_rows(snapshot_df, [(0, "a"), (1, "a")])
    assert_same_rows(store.read(), [(4, "b")])


def test_duplicate_load_id_is_skipped_after_later_loads(store, pairs):
    for load_id, value in [("day-1", "a"), ("1", "b"), ("day-1", "c")]:
        store.upsert(load_id, pairs((1, value)))
    assert_same_rows(store.read(), [(1, "b")])
    with pytest.raises(ValueError, match="name"):
        store.has_load("../*")


def test_empty_upserts_leave_rows_unchanged(store, pairs):
    store.upsert("nothing", pairs())
    assert_same_rows(store.read(), [])
    store.upsert("something", pairs((1, "a")))
    store.upsert("nothing-again", pairs())
    assert_same_rows(store.read(), [(1, "a")])


def test_uncommitted_upsert_is_not_visible(store, pairs):
    with stopped_before_commit():
        store.upsert("abandoned", pairs((0, "x"), (1, "x")))
    with pytest.raises(FileNotFoundError):
        store.read()
    store.upsert("first", pairs((4, "a")))
    with stopped_before_commit():
        store.upsert("second", pairs((4, "b"), (2, "b")))
    assert_same_rows(store.read(), [(4, "a")])
    store.upsert("second", pairs((4, "b"), (2, "b")))
    assert_same_rows(store.read(), [(4, "b"), (2, "b")])


def test_append_store_keeps_first_row_per_key(spark, pairs, tmp_path):
    store = AppendStore(spark, str(tmp_path), col("key") % 3, pairs().schema)
    assert_same_rows(store.read(), [])
    for df in (
        pairs(),
        pairs((1, "a")),
        pairs((1, "b"), (4, "b")),
        pairs((4, "c"), (2, "c")),
    ):
        store.append_unseen(df, ["key"])
    assert_same_rows(store.read(), [(1, "a"), (4, "b"), (2, "c")])


def _merge_with_failure_and_replay(lines_df, merge_fn, store_dir):
    """Merge three interleaved batches, one of which fails, is retried and is later replayed."""

    def merge_batch(load_no):
        return merge_fn(
            lines_df.filter(pmod("line_id", lit(3)) == load_no),
            str(store_dir),
            str(load_no),
        )

    merge_batch(2)
    with stopped_before_commit():
        merge_batch(0)
    return [merge_batch(load_no) for load_no in (0, 1, 0)][-1]


def test_incremental_quote_merge_matches_full_recompute(
    spark, awkward_folder, tmp_path
):
    lines_df = inputs.lines(spark, awkward_folder)
    quotes_df = _merge_with_failure_and_replay(lines_df, loads.merge_quotes, tmp_path)
    assert len(quotes_df.columns) == 27 and set(QUOTE_KEY) <= set(quotes_df.columns)
    sql = f"""SELECT * EXCLUDE (file_name, received_at, line, trade_year)
        FROM ({ingestion_sql.LATEST_VERSIONS_SQL})"""
    assert_matches_sql(quotes_df, connect_duckdb(awkward_folder), sql)


def test_incremental_stats_merge_matches_full_recompute(
    spark, awkward_folder, tmp_path
):
    lines_df = inputs.lines(spark, awkward_folder)
    stats_df = _merge_with_failure_and_replay(lines_df, loads.merge_stats, tmp_path)
    assert_matches_sql(
        stats_df.drop("outcome"),
        connect_duckdb(awkward_folder),
        inputs_sql.YEAR_STATS_SQL,
    )


def test_correction_overwrites_quote_but_accumulates_in_stats(spark, tmp_path):
    for load_no, close in enumerate([1000, 1200], 1):
        batch = make_line_rows([make_quote_line(close=close)], load_no)
        path = write_table(tmp_path / str(load_no), "quote_lines", batch)
        load_id = str(load_no)
        quotes_df = loads.upsert_quotes(
            spark, path, str(tmp_path / "quotes"), load_id
        ).rows
        stats_df = loads.update_stats(
            spark, path, str(tmp_path / "stats"), load_id
        ).rows
    assert_same_rows(quotes_df.select("line_id", "close"), [(2, 12.0)])
    assert_same_rows(
        stats_df, [(2025, "AAAA3", 10.0, 12.0, 1, 2, 200, 20.0, "updated")]
    )


def test_failed_fetch_is_not_recorded_in_manifest(spark, tmp_path):
    schema = "file_id long, file_path string, location string"
    files_df = spark.createDataFrame([(1, "a.zip", "nowhere://store/a.zip")], schema)
    with pytest.raises(Exception, match="Could not fetch"):
        loads.load_new_files(files_df, str(tmp_path))
    assert not (tmp_path / "manifest").exists()


def test_file_load_resumes_without_duplicates(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    store_dir = str(tmp_path / "store")
    landing_dir.mkdir()
    (landing_dir / "a.txt").write_text(make_quote_line("A"), "latin-1")
    loads.load_files(spark, str(landing_dir), store_dir)

    (landing_dir / "b.txt").write_text(make_quote_line("B"), "latin-1")
    with stopped_before_commit():
        loads.load_files(spark, str(landing_dir), store_dir)
    assert_same_rows(
        loads.read_loaded_table(spark, store_dir, "quotes").select("ticker"), [("A",)]
    )

    (landing_dir / "old.txt").write_text(make_quote_line("OLD"), "latin-1")
    os.utime(landing_dir / "old.txt", (1e9, 1e9))
    loads.load_files(spark, str(landing_dir), store_dir)
    manifest_df = loads.load_files(spark, str(landing_dir), store_dir).rows
    assert_same_rows(
        manifest_df.select("run_no", "quote_count"), [(1, 1), (2, 1), (2, 1)]
    )
    quotes_df = loads.read_loaded_table(spark, store_dir, "quotes")
    assert_same_rows(
        quotes_df.select("ticker", "run_no"), [("A", 1), ("B", 2), ("OLD", 2)]
    )
