"""Tests for the built-in queries and the corpus pipeline on the sample tables."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quotemill.llm import packing, queries, queries_sql
from quotemill.llm.__main__ import main
from quotemill.llm.bpe import tokenizer_path
from quotemill.llm.pii_patterns import PII_KINDS
from quotemill.sources.tables import read_table
from quotemill.workspace import store
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.llm.test_pii import reference_spans
from tests.support import assert_matches_sql, assert_same_rows, read_table_rows


@pytest.fixture(scope="module")
def sample(data_root):
    return data_root / "sf0.01"


@pytest.fixture
def tables(sample):
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "labels"):
        connection.register(name, pq.read_table(sample / f"{name}.parquet"))
    return connection


@pytest.mark.parametrize(
    "name", ["embedding_duplicates", "near_duplicate_classes", "nearest_vectors"]
)
def test_query_matches_reference_sql(spark, sample, tables, name):
    sql = getattr(queries_sql, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(queries, name)(spark, str(sample)), tables, sql)


def test_source_mix_sizes_and_targets_match_reference_sql(spark, sample, tables):
    mix = queries.source_mix(spark, str(sample)).toArrow()
    actual = mix.select(["doc_id", "size", "source_size", "target"])
    assert_matches_sql(actual, tables, queries_sql.SOURCE_TARGETS_SQL)
    steps = sorted(step for doc_steps in mix["steps"].to_pylist() for step in doc_steps)
    assert steps == list(range(1, len(steps) + 1))


@pytest.mark.parametrize(
    ("query", "fold", "is_right", "least"),
    [
        (queries.quality_scores, (2, 4), "predicted = quality", 0.95),
        (queries.toxicity_scores, (1, 3), "predicted = toxic", 0.93),
        (queries.document_languages, (2, 4), "lang_pred = lang", 0.98),
    ],
)
def test_model_accuracy_on_held_out_fold(
    spark, sample, tables, query, fold, is_right, least
):
    tables.register("found", query(spark, str(sample)).toArrow())
    folds = tables.sql("SELECT doc_id, held_out FROM found").fetchall()
    assert len(folds) == len(read_table_rows(sample, "documents"))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % fold[1] == fold[0])
        for doc_id, held_out in folds
    )
    sql = f"""SELECT avg(({is_right})::INT) FROM found JOIN documents USING (doc_id)
        LEFT JOIN labels USING (doc_id) WHERE held_out"""
    assert tables.sql(sql).fetchall()[0][0] >= least


def test_pii_span_counts_and_hashes_match_reference(spark, sample):
    texts = {doc_id: text for doc_id, text, *_ in read_table_rows(sample, "documents")}
    for row in queries.pii_spans(spark, str(sample)).collect():
        spans = sorted(reference_spans(texts.pop(row.doc_id)), key=lambda span: span[1])
        span_strings, kinds = [":".join(map(str, span)) for span in spans], [
            kind for kind, *_ in spans
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert all(row[f"n_{kind}"] == kinds.count(kind) for kind in PII_KINDS)
        assert set(span_strings) <= set(row.spans.split(","))
    assert not texts


def test_cli_writes_token_counts(spark, sample, tmp_path):
    main(["document_token_counts", str(sample), str(tmp_path)])
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    expected = [
        (doc_id, len(text.encode()), count, count > 512)
        for doc_id, text, *_ in read_table_rows(sample, "documents")
        for count in [len(tokenizer.encode(text, add_special_tokens=False))]
    ]
    assert_same_rows(pq.read_table(tmp_path), expected)


def test_each_pipeline_stage_transforms_its_input(spark, sample, tables):
    docs = read_table(spark, str(sample), "documents")
    columns, results = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = store(stage(spark, docs, str(sample)), name)
        results.append(docs.collect())
    non_toxic, deduplicated, masked, mixed, chunks = results

    retained_ids, labels = {row.doc_id for row in non_toxic}, tables.sql(
        "SELECT doc_id, toxic FROM labels"
    )
    outcome_counts = Counter(
        (label, doc_id in retained_ids) for doc_id, label in labels.fetchall()
    )
    assert outcome_counts[1, False] > 2 * outcome_counts[1, True]
    assert outcome_counts[0, False] < 0.02 * outcome_counts[0, True]
    assert len({row.text for row in deduplicated}) == len(deduplicated)
    assert len(deduplicated) < len({row.text for row in non_toxic})
    assert len(masked) == len(deduplicated) and any(
        reference_spans(row.text) for row in deduplicated
    )
    assert all(
        not reference_spans(row.text) and row.n_chars == len(row.text) for row in masked
    )
    sample_counts = Counter(row.doc_id for row in mixed)
    assert set(mixed) < set(masked) and max(sample_counts.values()) > 1
    assert (
        Counter(chunk.doc_id for chunk in chunks if chunk.start == 0) == sample_counts
    )


def test_packing_stage_preserves_tokens_of_every_sampled_row(spark):
    docs = documents(spark, ["ka lo mi", "su ta " * 5000, "ri po"])
    sampled_df = store(docs.union(docs.filter("doc_id = 1")), "draws")
    packed_df = store(corpus_pipeline.pack_sequences(spark, sampled_df, ""), "placed")
    sequence_rows = packing.assemble_sequences(
        packed_df, queries.SEQUENCE_TOKENS
    ).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequence_rows
    }

    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    expected, actual = Counter(), Counter()
    for doc in sampled_df.collect():
        ids = tokenizer.encode(doc.text, add_special_tokens=False).ids
        expected.update(
            (doc.doc_id, *indexed_token)
            for indexed_token in enumerate([*ids, queries.END_OF_DOCUMENT_ID])
        )
    for chunk in packed_df.collect():
        ids = sequences[chunk.sequence_id][chunk.offset :][: chunk.length]
        actual.update(
            (chunk.doc_id, *indexed_token)
            for indexed_token in enumerate(ids, chunk.start)
        )
    assert actual == expected


@pytest.mark.parametrize("count", [0, 1])
def test_pipeline_handles_empty_and_edge_case_tables(spark, tmp_path, count):
    rows = [(n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "a", "aa", "web")
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows * 2 * count, DOCUMENTS_SCHEMA)
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = spark.createDataFrame(
        [(0, None), (None, 1), (3, 0)] * count, "doc_id long, toxic int"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    packed_ids = {
        chunk.doc_id for chunk in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert packed_ids == {
        n for n, text in enumerate(EDGE_CASE_TEXTS * count) if (text or "").strip()
    }
