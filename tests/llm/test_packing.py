"""Tests that sequence packing places every token exactly once, with minimal padding."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from quotemill.llm import packing
from quotemill.llm.bpe import tokenizer_path
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_sentence,
    with_conflicting_columns,
)

HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(1, 4), max_size=5)


@settings(database=None, deadline=None)
@given(HISTOGRAMS, st.integers(0, 60))
def test_subset_sum_matches_brute_force(histogram, capacity):
    choices = product(
        *(range(0, length * count + 1, length) for length, count in histogram.items())
    )
    selected = packing.solve_subset_sum(sorted(histogram), histogram, capacity)
    assert selected <= Counter(histogram)
    assert sum(selected.elements()) == max(
        total for total in map(sum, choices) if total <= capacity
    )


def test_plan_for_billions_of_chunks_is_compact_with_minimal_padding():
    lengths = np.random.default_rng(0).lognormal(5, 1, 100_000).astype(int) % 512 + 1
    histogram = {
        length: count * 100_003 for length, count in Counter(lengths.tolist()).items()
    }
    plan = list(packing.plan_sequences(histogram, 512))
    packed_counts = Counter()
    for pattern, repeats in plan:
        assert sum(pattern.elements()) <= 512
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(plan) < 4 * 512
    assert sum(repeats for _, repeats in plan) * 512 < 1.001 * lengths.sum() * 100_003


def test_packed_sequences_round_trip_every_document(scattered):
    rng = random.Random(1)
    capacity = 64
    path = tokenizer_path("word_bpe_49k.json")
    texts = [
        *(generate_sentence(rng, rng.randint(1, 60)) for _ in range(150)),
        *EDGE_CASE_TEXTS[:-2],
        "ab " * 5000,
    ]
    rows = [
        (n, text, None, None) for n, text in enumerate([*texts, "a " * 63, "a " * 64])
    ]
    rows += [rows[0]] * 60 + [(None, "no id", None, None)]
    docs = with_conflicting_columns(scattered.createDataFrame(rows, DOCUMENTS_SCHEMA))
    chunks_df = with_conflicting_columns(
        packing.chunk_documents(docs, path, 2, capacity)
    )
    packed_df = packing.pack_chunks(chunks_df, capacity).checkpoint()
    sequences_df = packing.assemble_sequences(packed_df, capacity, pad_id=7)
    sequences = {row.sequence_id: row for row in sequences_df.collect()}

    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    actual = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    for chunk in packed_df.collect():
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[chunk.offset :][
            : chunk.length
        ]
        actual.update(
            (chunk.doc_id, chunk.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, chunk.start)
        )
    assert actual == expected
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) * capacity < 1.03 * expected.total()
    for row in sequences.values():
        padding = np.frombuffer(row.ids, "<u4")[row.tokens :].tolist()
        assert padding == [7] * (
            0 if row.tokens.bit_count() == 1 else capacity - row.tokens
        )


def test_sequences_are_ordered_by_phase(scattered):
    chunks_df = scattered.range(1000).selectExpr(
        "id AS doc_id", "0 AS start", "id * id % 37 + 1 AS length", "999 - id AS turn"
    )
    packed = packing.pack_chunks(chunks_df, 64, "turn", phase_size=300).collect()
    phases = {(chunk.sequence_id, chunk.turn // 300) for chunk in packed}
    assert len(packed) == 1000 and [n for n, _ in sorted(phases)] == list(
        range(len(phases))
    )
    assert sorted(phases) == sorted(phases, key=lambda pair: pair[::-1])


def test_empty_input_returns_no_chunks(spark):
    chunks_df = packing.chunk_documents(
        documents(spark, []), tokenizer_path("word_bpe_49k.json"), 2, 8
    )
    assert packing.pack_chunks(chunks_df, 8).collect() == []


def test_rejects_chunk_exceeding_capacity(spark):
    chunks_df = spark.createDataFrame(
        [(1, 0, 9)], "doc_id long, start long, length long"
    )
    with pytest.raises(PythonException, match="from 1 to 8"):
        packing.pack_chunks(chunks_df, 8)
