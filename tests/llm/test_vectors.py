"""Tests comparing embedding deduplication and nearest-neighbour search with brute-force results."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm import neighbours
from quotemill.llm.hilbert import hilbert_keys
from quotemill.llm.semantic_dedup import deduplicate_embeddings
from quotemill.llm.vectors import to_list_array, normalize_rows
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    INVALID_VECTORS,
    find_component_roots,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def _generate_clustered_vectors(
    count: int, num_clusters: int, noise_std: float, dimensions: int = 24
) -> np.ndarray:
    rng = np.random.default_rng(count)
    centres = rng.standard_normal((num_clusters, dimensions))[
        rng.integers(num_clusters, size=count)
    ]
    return (
        (centres + noise_std * rng.standard_normal(centres.shape))
        .astype(np.float32)
        .astype(float)
    )


def _make_embeddings_df(spark, vectors, labels=None):
    labels = [0] * len(vectors) if labels is None else labels
    rows = [(n, *row) for n, row in enumerate(zip(vectors, labels))]
    return with_conflicting_columns(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))


def test_duplicate_counts_and_components_match_brute_force(scattered):
    vectors = _generate_clustered_vectors(600, 60, 0.27)
    vectors[:200] = vectors[0] + 0.01 * _generate_clustered_vectors(200, 200, 0)
    vectors[200:230], labels = vectors[230], np.arange(600) % 3
    vectors = vectors.astype(np.float32).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(600, dtype=bool)
    )
    roots = find_component_roots(range(600), np.argwhere(adjacency).tolist())
    expected = [
        (n, int(adjacency[n].sum()), roots[n], roots[n] == n) for n in range(600)
    ]
    embeddings = _make_embeddings_df(scattered, vectors.tolist(), labels.tolist())
    assert_same_rows(
        deduplicate_embeddings(embeddings, 0.93, cell_size=16, tile_size=25), expected
    )


def test_finds_near_threshold_pairs_across_many_cells(spark):
    base, orthogonal = np.random.default_rng(7).standard_normal((2, 25_000, 64))
    base = normalize_rows(base)
    orthogonal = normalize_rows(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    vectors = np.vstack([base, 0.935 * base + np.sqrt(1 - 0.935**2) * orthogonal])
    table = pa.table(
        {"vec_id": np.arange(len(vectors)), "embedding": to_list_array(vectors)}
    )
    embeddings = spark.createDataFrame(table).selectExpr("*", "0 AS label")
    num_missed = deduplicate_embeddings(embeddings, 0.93).filter("kept").count() - len(
        base
    )
    assert 0 <= num_missed <= len(base) / 2000


def test_invalid_vectors_and_null_labels_never_match(spark):
    singletons = [*INVALID_VECTORS * 2, [1.0, 0.0], [1.0, 0.0]]
    labels = [0] * (len(singletons) - 2) + [None, None, 0, 0]
    embeddings = _make_embeddings_df(spark, [*singletons, [3e38, 0.0], [1e-40]], labels)
    root_id = len(singletons)
    expected = [(n, 0, n, True) for n in range(root_id)]
    expected += [(root_id, 1, root_id, True), (root_id + 1, 1, root_id, False)]
    assert_same_rows(
        deduplicate_embeddings(embeddings.union(embeddings), 0.93), expected
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = _make_embeddings_df(spark, [])
    assert deduplicate_embeddings(empty_df, 0.93).collect() == []
    assert (
        neighbours.nearest_neighbours(
            empty_df, _make_embeddings_df(spark, [[1.0]]), 3
        ).collect()
        == []
    )
    assert neighbours.nearest_neighbours(empty_df, empty_df, 3).collect() == []


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(("clusters", "widest"), [(100, 150), (3000, 1500)])
def test_estimated_search_window_is_bounded_and_achieves_high_recall(
    scattered, clusters, widest
):
    vectors = _generate_clustered_vectors(3000, clusters, 0.15)
    embeddings = _make_embeddings_df(scattered, vectors.tolist())
    index = neighbours.build_index(
        embeddings, embeddings.filter("vec_id % 10 = 0"), curves=6
    )
    window = neighbours.estimate_search_window(
        index, 10, recall=0.95, trial_queries=100
    )
    actual = collect_rows(neighbours.search(index, 10, window, block_size=64))
    dot_products = vectors @ vectors.T - np.diag([np.inf] * len(vectors))
    expected = {
        (q, n)
        for q in range(0, len(vectors), 10)
        for n in np.argsort(-dot_products[q])[:10]
    }
    assert len(actual) == len(expected) and window < widest
    assert len(expected & {(query, n) for query, _, n, _ in actual}) >= 0.9 * len(
        expected
    )
    assert all(
        score == pytest.approx(dot_products[q, n], rel=1e-12)
        for q, _, n, score in actual
    )


def test_search_handles_ties_few_candidates_and_invalid_vectors(spark):
    embeddings = _make_embeddings_df(
        spark, [[1.0, 0.0], [2.0, 1.0], [2.0], [-1.0, 5.0], *INVALID_VECTORS]
    )
    queries_df = embeddings.filter("vec_id = 0 OR vec_id > 3")
    actual_df = neighbours.nearest_neighbours(
        embeddings.union(embeddings), queries_df, 5, block_size=2
    )
    assert_same_rows(actual_df, [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)])
