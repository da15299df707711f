"""Tests that the filtered similarity join finds the same clusters as an all-pairs comparison."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import jaccard
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    find_component_roots,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_same_rows


def _brute_force_duplicates(
    texts: list[str | None], width: int, threshold: str
) -> tuple[list, list, list]:
    """Compare all pairs; return clusters, representatives and edges between representatives."""

    def get_shingles(text: str) -> set:
        tokens = re.findall(rb"[^ \t-\r]+", text.encode().lower())
        starts = range(max(len(tokens) - width + 1, bool(tokens)))
        return {tuple(tokens[start : start + width]) for start in starts}

    shingle_sets = [get_shingles(text or "") for text in texts]
    min_similarity = Fraction(threshold)
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and len(a & b) >= min_similarity * len(a | b)
    ]
    roots = find_component_roots(range(len(shingle_sets)), edges)
    representatives = [
        shingle_sets.index(shingles) if shingles else n
        for n, shingles in enumerate(shingle_sets)
    ]
    return (
        [(n, len(shingles), roots[n]) for n, shingles in enumerate(shingle_sets)],
        list(enumerate(representatives)),
        [
            (i, j)
            for i, j in edges
            if (representatives[i], representatives[j]) == (i, j)
        ],
    )


def _apply_random_edits(
    rng: random.Random, base: list[str], num_edits: int, vocabulary: list[str]
) -> list[str]:
    edited = list(base)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randint(0, 1)] = rng.choices(
            vocabulary, k=rng.randint(0, 1)
        )
    return edited


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (5, "0.8"), (1, "0.5")])
def test_clusters_and_pairs_match_brute_force(scattered, width, threshold):
    rng = random.Random(width)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a b", "A\tb", "b a", "É", "é"]
    shared_prefix = generate_words(rng, 40)
    vocabulary = generate_words(rng, 3)
    for length in (12, 40, 90, 200):
        base = mutated = generate_words(rng, length)
        for _ in range(25):
            mutated = _apply_random_edits(rng, mutated, 2, vocabulary)
            near_duplicate = _apply_random_edits(
                rng, base, rng.randint(1, 4), vocabulary
            )
            texts += map(
                " ".join,
                [mutated, near_duplicate, shared_prefix + generate_words(rng, 5)],
            )
    # Boundary cases: 20 shingles compared with their first 18, 16 and 10 hit the thresholds exactly.
    texts += [
        " ".join(map(str, range(size + width - 1))) for size in (20, 18, 16, 10, 4)
    ]
    rng.shuffle(texts)
    args = documents(scattered, texts), width, float(threshold)
    results = jaccard.cluster_near_duplicates(*args), *jaccard.find_similar_pairs(*args)
    for actual, expected in zip(
        results, _brute_force_duplicates(texts, width, threshold), strict=True
    ):
        assert_same_rows(actual, expected)


def test_large_cluster_verifies_few_pairs_without_repeats(spark, monkeypatch):
    rng = random.Random(1)
    verified_pairs = []
    original_verify = jaccard._verified
    base = generate_words(rng, 300)
    near_duplicates = [
        " ".join([*base[: 5 + n % 290], f"only{n}", *base[5 + n % 290 :]])
        for n in range(1500)
    ]

    def verify_spy(pairs_df, *args):
        verified_pairs.extend(pairs_df.collect())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    # The two halves of the text look like ideal cluster leaders but have no near-duplicates.
    halves = [" ".join(base[:152]), " ".join(base[148:])]
    clusters_df = jaccard.cluster_near_duplicates(
        documents(spark, halves + near_duplicates + ["exact copy"] * 1500)
    )
    assert {row.component_id for row in clusters_df.collect()} == {0, 1, 2, 1502}
    assert len(set(verified_pairs)) == len(verified_pairs) < 10 * len(near_duplicates)


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    rows = [
        (5, "a b"),
        (-3, "A  B"),
        (5, "a b"),
        (7, None),
        (7, "c"),
        (8, None),
        (None, "d"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [(-3, "A  B"), (7, "c"), (8, None)]
    )


def test_empty_input_produces_no_clusters_or_pairs(spark):
    assert jaccard.cluster_near_duplicates(documents(spark, [])).collect() == []
    assert [
        df.collect() for df in jaccard.find_similar_pairs(documents(spark, []))
    ] == [[], []]


@settings(database=None, deadline=None, max_examples=300)
@given(st.sets(st.integers(0, 70)), st.sets(st.integers(0, 70)), st.integers(-2, 2))
def test_suffix_filter_matches_exact_overlap_check(left, changes, margin):
    right = left ^ changes
    min_overlap = max(len(left & right) + margin, 1)
    arrays = (np.array(sorted(side), np.int64) for side in (left, right))
    assert jaccard.overlap_reaches(*arrays, min_overlap) == (
        len(left & right) >= min_overlap
    )
