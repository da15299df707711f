"""Connected components over an edge list of row IDs."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.operators.lineage import connected_components

_EDGES_PER_TASK = 1_000_000


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of the given edges and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return nodes, nodes[roots]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered := list(batches):
        src, dst = (
            column.to_numpy() for column in pa.Table.from_batches(buffered).columns
        )
        yield pa.record_batch(list(find_local_roots(src, dst)), ["node", "root"])


def components(edges: DataFrame, key: str) -> DataFrame:
    """Return ``key`` and ``component_id`` (the component's smallest ID) for each non-root node.

    ``edges`` has two ``bigint`` columns and is read twice. Each task first contracts a bounded
    partition of the edges into stars, which saves the distributed algorithm most of its iterations.
    """
    partitioned_edges = edges.repartition(
        math.ceil((edges.count() + 1) / _EDGES_PER_TASK)
    )
    star_edges = partitioned_edges.mapInArrow(_contract_edges, "node long, root long")
    return connected_components(star_edges).toDF(key, "component_id")
