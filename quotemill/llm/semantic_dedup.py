"""Semantic deduplication of embeddings by cosine similarity.

Spherical k-means partitions the vectors into cells, as in Abbas et al., "SemDeDup" (2023). Each
vector is assigned to its nearest cell and probes its few nearest cells, including its own, so
pairs that span a cell boundary are still compared. The vectors probing a cell (queries, counted
in ``visitors``) are compared with those assigned to it (candidates, counted in ``residents``) in
tiles of bounded size. A tile emits link counts and a spanning forest instead of pairs, so a large
group of near-duplicates costs matrix products across the cluster but produces at most one row per
member per tile.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from quotemill.llm.components import components, find_local_roots
from quotemill.llm.frames import deduplicate_by_id, sample_by_id
from quotemill.llm.vectors import (
    is_valid_vector,
    to_list_array,
    to_matrix,
    normalize_rows,
)
from quotemill.operators.joins import broadcast_if_small, lookup_join
from quotemill.workspace import checkpoint, store

_KMEANS_PASSES = 8
# Vectors sampled per cell to fit the centroids. The total sample is capped at 128 MiB.
_SAMPLE_PER_CELL = 64
_MAX_SAMPLE_VALUES = 1 << 24
_MIN_SAMPLE_PER_CELL = 8
_MAX_PRODUCTS_PER_BATCH = 1 << 22
_TRIAL_VECTORS = 5_000
_TRIAL_PAIRS = 50_000


def deduplicate_embeddings(
    embeddings: DataFrame,
    threshold: float,
    cell_size: int = 256,
    probes: int = 6,
    tile_size: int = 1024,
    recall: float = 0.9999,
) -> DataFrame:
    """Link vectors with the same ``label`` and a cosine similarity of at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (the number of directly linked vectors), ``component_id`` (the
    minimum id in the connected component) and ``kept`` (whether the row has that id). Similarity
    is computed in double precision, and there are no false positives. A link is missed only if
    neither vector probes the other's cell. Each vector probes its ``probes`` nearest cells, or
    more if needed to reach ``recall`` on synthetic pairs exactly at the threshold.

    A row is never linked if its label is null or its ``embedding`` is null, empty, zero or has a
    null or non-finite component. Shorter vectors are zero-padded. Rows with a null id are dropped,
    duplicate ids resolve to the greatest row, and other columns are ignored.
    """
    rows = embeddings.select(col("vec_id").cast("long"), "embedding", "label")
    rows = deduplicate_by_id(rows, "vec_id", ["embedding", "label"])
    valid = rows.filter(is_valid_vector("embedding") & col("label").isNotNull())
    label_stats = valid.groupBy("label").agg(count("*"), F.max(size("embedding")))
    max_rows, dimensions = label_stats.agg(
        F.max(label_stats[1]), F.max(label_stats[2])
    ).first()
    centroids = fit_centroids(
        valid, math.ceil((max_rows or 0) / cell_size), dimensions or 1
    )
    if len(centroids) > probes:
        probes = max(probes, estimate_probes(valid, centroids, threshold, recall))

    aggregates = F.min("vec_id").alias("vec_id"), count("*").alias("copies")
    distinct = valid.groupBy("label", "embedding").agg(*aggregates)
    distinct = store(
        distinct.withColumn("cells", _nearest_cells(centroids, probes)), "cells"
    )
    links = store(
        _compare_in_tiles(distinct, threshold, centroids.shape[1], tile_size), "links"
    )

    roots = components(
        links.filter("vec_id != root").select("vec_id", "root"), "vec_id"
    )
    # Match exact duplicates on a 128-bit hash to avoid shuffling the vectors again.
    hashes = (xxhash64(lit(seed), "embedding") for seed in range(2))
    join_key = struct("label", *hashes).alias("identity")
    results = (
        distinct.select("vec_id", "copies", join_key)
        .join(
            links.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left"
        )
        .join(roots, "vec_id", "left")
        .withColumn("component_id", coalesce("component_id", "vec_id"))
        .drop("vec_id")
    )
    n_links = coalesce("links", lit(0)) + coalesce(col("copies") - 1, lit(0))
    component = coalesce("component_id", "vec_id")
    keyed_rows = rows.select(
        "vec_id", when(is_valid_vector("embedding"), join_key).alias("identity")
    )
    return lookup_join(keyed_rows, results, ["identity"], "left").select(
        "vec_id",
        n_links.alias("n_links"),
        component.alias("component_id"),
        (component == col("vec_id")).alias("kept"),
    )


def fit_centroids(vectors: DataFrame, max_cells: int, dimensions: int) -> np.ndarray:
    """Fit up to ``max_cells`` spherical k-means centroids on a bounded sample of valid vectors."""
    limit = min(max_cells * _SAMPLE_PER_CELL, _MAX_SAMPLE_VALUES // dimensions)
    sample = sample_by_id(vectors, "vec_id", limit).select("embedding").toArrow()
    points = normalize_rows(to_matrix(sample["embedding"], dimensions))
    centroids = points[
        : min(max_cells, math.ceil(len(points) / _MIN_SAMPLE_PER_CELL))
    ].copy()
    for _ in range(_KMEANS_PASSES if len(points) else 0):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_centroids(points, centroids, 1)[:, 0], points)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = normalize_rows(sums[is_nonzero])
    return centroids


def estimate_probes(
    vectors: DataFrame, centroids: np.ndarray, threshold: float, recall: float
) -> int:
    """Estimate how many cells to probe to reach ``recall`` for pairs at ``threshold``.

    Each synthetic pair is one of the valid ``vectors`` and a copy rotated in a random direction.
    """
    dimensions = centroids.shape[1]
    cosine = min(max(threshold, -1), 1)
    if dimensions == 1:
        return len(centroids) if cosine == -1 else 1
    # Rehash to sample independently of the training vectors, which lie closer to the centroids.
    rehashed = vectors.select(xxhash64("vec_id").alias("trial"), "embedding")
    sample = sample_by_id(rehashed, "trial", _TRIAL_VECTORS).toArrow()
    points = normalize_rows(to_matrix(sample["embedding"], dimensions))

    def cell_rank(scores: np.ndarray, other_scores: np.ndarray) -> np.ndarray:
        cutoff = np.take_along_axis(
            scores, other_scores.argmax(axis=1, keepdims=True), axis=1
        )
        return (scores >= cutoff).sum(axis=1)

    rng, ranks = np.random.default_rng(0), []
    n_blocks = _TRIAL_PAIRS * max(centroids.shape) // _MAX_PRODUCTS_PER_BATCH + 1
    for indices in np.array_split(
        rng.integers(len(points), size=_TRIAL_PAIRS), n_blocks
    ):
        base = points[indices]
        noise = rng.standard_normal((len(indices), dimensions))
        noise = normalize_rows(noise - base * (noise * base).sum(axis=1, keepdims=True))
        rotated = cosine * base + math.sqrt(1 - cosine**2) * noise
        scores_a = base @ centroids.T
        scores_b = rotated @ centroids.T
        ranks.append(
            np.minimum(cell_rank(scores_a, scores_b), cell_rank(scores_b, scores_a))
        )
    return int(np.quantile(np.concatenate(ranks), recall, method="higher"))


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest centroids, nearest first."""
    k, nearest = min(k, len(centroids)), []
    for block in np.array_split(
        points, len(points) * len(centroids) // _MAX_PRODUCTS_PER_BATCH + 1
    ):
        nearest.append(np.argpartition(-(block @ centroids.T), range(k))[:, :k].copy())
    return np.concatenate(nearest)


def _nearest_cells(centroids: np.ndarray, probes: int) -> Column:
    def find_nearest(vectors: pa.Array) -> pa.Array:
        points = normalize_rows(to_matrix(vectors, centroids.shape[1]))
        return to_list_array(
            _nearest_centroids(points, centroids, probes).astype(np.int32)
        )

    return arrow_udf(find_nearest, "array<int>")("embedding")


def _compare_in_tiles(
    vectors: DataFrame, threshold: float, dimensions: int, tile_size: int
) -> DataFrame:
    """Return each linked vector's ``links`` count and minimum connected id (``root``) per tile."""
    probes = vectors.select("*", posexplode("cells").alias("probe", "cell"))
    is_nearest = col("probe") == 0
    cell_counts = checkpoint(
        probes.groupBy("label", "cell")
        .agg(count("*").alias("visitors"), count_if(is_nearest).alias("residents"))
        .filter("visitors > 1 AND residents > 0")
    )
    cell_counts = broadcast_if_small(cell_counts, cell_counts.count())

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        """Hash each row to a block on its side and replicate it for every opposite block."""
        block = pmod(xxhash64("vec_id"), ceil(col(side) / tile_size))
        other_blocks = explode(sequence(lit(0), ceil(col(other_side) / tile_size) - 1))
        assigned = lookup_join(df, cell_counts, ["label", "cell"]).withColumn(
            side, block
        )
        return assigned.withColumn(other_side, other_blocks).toDF(*assigned.columns)

    def compare(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _compare_tile(queries, candidates, threshold, dimensions)

    tile_keys = ["label", "cell", "visitors", "residents"]
    queries = assign_tiles(probes, "visitors", "residents").groupBy(*tile_keys)
    candidates = assign_tiles(
        probes.filter(is_nearest), "residents", "visitors"
    ).groupBy(*tile_keys)
    return queries.cogroup(candidates).applyInArrow(
        compare, "vec_id long, links long, root long"
    )


def _compare_tile(
    queries: pa.Table, candidates: pa.Table, threshold: float, dimensions: int
) -> pa.Table:
    if not len(queries) or not len(candidates):
        return pa.table(
            dict.fromkeys(["vec_id", "links", "root"], np.empty(0, np.int64))
        )
    sides = (queries, candidates)
    probes = len(queries["cells"][0])
    query_ids, cand_ids = (side["vec_id"].to_numpy() for side in sides)
    query_copies, cand_copies = (side["copies"].to_numpy() for side in sides)
    query_cells, cand_cells = (to_matrix(side["cells"], probes) for side in sides)
    query_points, cand_points = (
        normalize_rows(to_matrix(side["embedding"], dimensions)) for side in sides
    )
    query_idx, cand_idx = np.nonzero(query_points @ cand_points.T >= threshold)

    # Vectors that probe each other's cells match twice. Keep the match with the lower query id.
    mutual = np.any(
        [probe[cand_idx] == query_cells[query_idx, 0] for probe in cand_cells.T], axis=0
    )
    keep_mask = ~mutual | (query_ids[query_idx] < cand_ids[cand_idx])
    query_idx, cand_idx = query_idx[keep_mask], cand_idx[keep_mask]

    node_ids, roots = find_local_roots(query_ids[query_idx], cand_ids[cand_idx])
    endpoints = np.searchsorted(
        node_ids, np.concatenate([query_ids[query_idx], cand_ids[cand_idx]])
    )
    links = np.bincount(
        endpoints, np.concatenate([cand_copies[cand_idx], query_copies[query_idx]])
    )
    return pa.table(
        {"vec_id": node_ids, "links": links.astype(np.int64), "root": roots}
    )
