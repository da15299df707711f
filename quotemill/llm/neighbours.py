"""Approximate maximum inner product search using shifted Hilbert curves.

For each curve, the normalised vectors are randomly projected to a few dimensions, shifted, and
sorted by Hilbert key; see Liao, Lopez and Leutenegger, "High Dimensional Similarity Search
With Space Filling Curves" (2001). Spark range-partitions every ordering into equal-sized blocks.
Each query is scored against the blocks in a window around its key, and the results are merged.

The distance to a true neighbour along a curve depends on the data: a block or two for clustered
embeddings, much of the table for noise. The window is therefore estimated from a query sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    percentile,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from quotemill.llm.frames import deduplicate_by_id, sample_by_id
from quotemill.llm.hilbert import hilbert_keys
from quotemill.llm.vectors import (
    is_valid_vector,
    to_list_array,
    to_matrix,
    normalize_rows,
)
from quotemill.operators.joins import lookup_join
from quotemill.operators.ordering import with_running_sums_and_lags
from quotemill.workspace import store

_CURVE_DIMENSIONS = 12
_CURVE_BITS = 5
_QUERIES_PER_TILE = 4096
_QUERY_BATCH_SIZE = 256
_NEIGHBOURS_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"


class CurveIndex(NamedTuple):
    """Candidate and query positions on every curve, given as a running count of candidates."""

    places: DataFrame
    """Columns: ``curve``, ``vec_id``, ``place`` and ``is_query``."""
    candidates: DataFrame
    queries: DataFrame
    size: int
    dimensions: int


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    curves: int = 6,
    block_size: int = 1024,
    trial_queries: int = 200,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query, ranked by inner product.

    Both inputs need ``vec_id`` and ``embedding``. A query never matches the row with its own id.
    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision inner
    product of the original vectors. Ties are broken by lowest id. The search window is the smallest
    that reaches ``recall`` on a sample of ``trial_queries``, measured against a brute-force search.

    Vectors that are null, empty, zero or have a null or non-finite component are excluded. Shorter
    vectors are zero-padded. Rows with a null id are dropped, duplicate ids keep the greatest
    embedding, and other columns are ignored.
    """
    index = build_index(embeddings, queries, curves)
    window = max(k + 1, estimate_search_window(index, k, recall, trial_queries))
    return search(index, k, window, block_size)


def build_index(embeddings: DataFrame, queries: DataFrame, curves: int) -> CurveIndex:
    """Sort the valid vectors along each curve and locate each query among the candidates."""
    candidates = _prepare_vectors(embeddings, is_query=False)
    queries = _prepare_vectors(queries, is_query=True)
    vectors = candidates.union(queries)
    is_candidate = ~col("is_query")
    num_candidates, dimensions = vectors.agg(
        count_if(is_candidate), F.max(F.size("embedding"))
    ).first()

    def compute_keys(embedding: pa.Array) -> pa.Array:
        points = normalize_rows(to_matrix(embedding, dimensions))
        return to_list_array(
            np.column_stack([_curve_keys(points, curve) for curve in range(curves)])
        )

    all_keys = arrow_udf(compute_keys, "array<long>")("embedding")
    keyed = vectors.select(
        "vec_id", "is_query", posexplode(all_keys).alias("curve", "key")
    )
    # Sort a query before candidates with the same key, so it is next to the low ids that win ties.
    sort_keys = ["key", is_candidate, "vec_id"]
    positioned = with_running_sums_and_lags(
        keyed, ["curve"], sort_keys, sums={"place": is_candidate.cast("long")}
    )
    positions = store(
        positioned.select("curve", "vec_id", "place", "is_query"), "curves"
    )
    return CurveIndex(positions, candidates, queries, num_candidates, dimensions)


def _prepare_vectors(df: DataFrame, is_query: bool) -> DataFrame:
    df = df.select(
        col("vec_id").cast("long"), "embedding", lit(is_query).alias("is_query")
    )
    return deduplicate_by_id(df, "vec_id", ["embedding"]).filter(
        is_valid_vector("embedding")
    )


def _curve_keys(points: np.ndarray, curve: int) -> np.ndarray:
    rng = np.random.default_rng(curve)
    projected = points @ rng.standard_normal((points.shape[1], _CURVE_DIMENSIONS))
    shifted = projected + rng.uniform(-0.5, 0.5, _CURVE_DIMENSIONS)
    # Projected unit vectors are standard normal, so normal quantiles give evenly filled bins.
    bin_edges = NormalDist().quantiles(1 << _CURVE_BITS)
    return hilbert_keys(np.searchsorted(bin_edges, shifted), _CURVE_BITS)


def estimate_search_window(
    index: CurveIndex, k: int, recall: float, trial_queries: int
) -> int:
    """Estimate the window radius covering ``recall`` of the true neighbours on at least one curve."""
    sample_queries = sample_by_id(index.queries, "vec_id", trial_queries).toArrow()
    dimensions = index.dimensions

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _score_candidates(sample_queries, batch, k, dimensions)

    ground_truth = _merge_top_k(
        index.candidates.mapInArrow(score_batches, _NEIGHBOURS_SCHEMA), k
    )
    query_positions = index.places.filter("is_query").toDF(
        "curve", "query_id", "own_place", "asks"
    )
    # Both broadcasts are bounded by the number of sampled queries.
    neighbour_positions = index.places.filter("NOT is_query").join(
        broadcast(ground_truth), "vec_id"
    )
    distances = (
        query_positions.join(broadcast(neighbour_positions), ["curve", "query_id"])
        .groupBy("query_id", "vec_id")
        .agg(F.min(F.abs(col("place") - col("own_place"))).alias("gap"))
    )
    return distances.agg(ceil(percentile("gap", recall))).first()[0] or 0


def search(index: CurveIndex, k: int, window: int, block_size: int) -> DataFrame:
    """Score each query against all blocks within ``window`` positions and merge the top ``k``."""
    dimensions = index.dimensions
    first_block, current_block, last_block = (
        expr(
            f"(least(greatest(place + {shift}, 1), {max(index.size, 1)}) - 1) DIV {block_size}"
        )
        for shift in (-window, 0, window)
    )
    window_blocks = explode(sequence(first_block, last_block))
    query_blocks = index.places.filter("is_query").withColumn("block", window_blocks)
    # Salt hot blocks to limit skew: replicate the block and spread its queries across tasks.
    num_salts = ceil(count("*") / _QUERIES_PER_TILE).alias("shares")
    salt_counts = query_blocks.groupBy("curve", "block").agg(num_salts)

    def group_by_tile(df: DataFrame, salt: Column, vectors: DataFrame) -> GroupedData:
        salted = lookup_join(df, salt_counts, ["curve", "block"]).withColumn(
            "share", salt
        )
        columns = ["curve", "block", "share", "vec_id", "embedding"]
        return (
            salted.join(vectors, "vec_id")
            .select(*columns)
            .toDF(*columns)
            .groupBy(*columns[:3])
        )

    candidate_blocks = index.places.filter("NOT is_query").withColumn(
        "block", current_block
    )
    query_tiles = group_by_tile(
        query_blocks, pmod(xxhash64("vec_id"), "shares"), index.queries
    )
    candidate_tiles = group_by_tile(
        candidate_blocks, explode(sequence(lit(0), col("shares") - 1)), index.candidates
    )

    def score_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _score_candidates(queries, candidates, k, dimensions)
        )

    return _merge_top_k(
        query_tiles.cogroup(candidate_tiles).applyInArrow(
            score_tile, _NEIGHBOURS_SCHEMA
        ),
        k,
    )


def _score_candidates(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int, dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` candidates for each query.

    A matrix product builds a shortlist, but its rounding depends on row position. The shortlist is
    reranked with a fixed summation order, so identical vectors get identical scores in any block.
    """
    candidate_ids = candidates["vec_id"].to_numpy()
    candidate_matrix = to_matrix(candidates["embedding"], dimensions)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        query_ids, query_matrix = batch["vec_id"].to_numpy(), to_matrix(
            batch["embedding"], dimensions
        )
        approx_scores = query_matrix @ candidate_matrix.T
        not_self = query_ids[:, None] != candidate_ids
        approx_scores[~not_self] = -np.inf
        kth = max(len(candidate_ids) - k, 0)
        tolerance = (
            1e-12
            * np.abs(query_matrix).sum(axis=1)
            * np.abs(candidate_matrix).max(initial=0)
        )
        threshold = (
            np.partition(approx_scores, kth, axis=1)[:, kth:].min(
                axis=1, initial=np.inf
            )
            - tolerance
        )
        query_idx, candidate_idx = np.nonzero(
            not_self & (approx_scores >= threshold[:, None])
        )
        scores = sum(
            left[query_idx] * right[candidate_idx]
            for left, right in zip(query_matrix.T, candidate_matrix.T)
        )
        yield _select_top_k(
            query_ids[query_idx], candidate_ids[candidate_idx], scores, k
        )


def _select_top_k(
    query_ids: np.ndarray, candidate_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return one row per query, sorted by query id, with its top ``k`` distinct candidates."""
    order = np.lexsort((candidate_ids, -scores, query_ids))
    order = np.delete(
        order,
        np.flatnonzero(np.diff(query_ids[order]) | np.diff(candidate_ids[order]) == 0),
    )
    sorted_query_ids = query_ids[order]
    order = order[
        np.arange(len(order)) - np.searchsorted(sorted_query_ids, sorted_query_ids) < k
    ]
    sorted_query_ids, starts = np.unique(query_ids[order], return_index=True)
    offsets = np.append(starts, len(order))
    list_columns = [
        pa.ListArray.from_arrays(offsets, values[order])
        for values in (candidate_ids, scores)
    ]
    return pa.record_batch(
        [sorted_query_ids, *list_columns], ["query_id", "vec_ids", "scores"]
    )


def _merge_top_k(partial_results: DataFrame, k: int) -> DataFrame:
    """Merge each query's partial top-``k`` lists, buffering only the last query between batches."""

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            combined = pa.concat_batches(
                [*(row.cast(batch.schema) for row in pending), batch]
            )
            query_ids = combined["query_id"].take(
                combined["vec_ids"].value_parent_indices()
            )
            flat_columns = (
                query_ids,
                combined["vec_ids"].flatten(),
                combined["scores"].flatten(),
            )
            merged = _select_top_k(*(column.to_numpy() for column in flat_columns), k)
            yield merged[:-1]
            pending = [merged[-1:]]
        yield from pending

    by_query = partial_results.repartition("query_id").sortWithinPartitions("query_id")
    merged = by_query.mapInArrow(merge_batches, _NEIGHBOURS_SCHEMA)
    exploded = merged.select("*", posexplode("vec_ids").alias("index", "vec_id"))
    rank = col("index") + 1
    score = col("scores")[col("index")]
    return exploded.select(
        "query_id", rank.alias("rank"), "vec_id", score.alias("score")
    )
