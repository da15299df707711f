"""Group duplicate texts so that a model can train on one example per group.

Exact duplicates always share a group. Near-duplicates do if their MinHash signatures match in any
LSH band, which holds for 99% of pairs at a Jaccard similarity of 0.9 and 3% at 0.5. Texts are not
shuffled and pairs are not verified, so use ``jaccard`` instead to decide which documents to remove.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, xxhash64

from quotemill.llm.components import components
from quotemill.llm.shingles import shingle_sets
from quotemill.llm.texts import map_texts, lengths_to_offsets, mix64, sanitized_text
from quotemill.llm.vectors import to_list_array
from quotemill.operators.joins import lookup_join
from quotemill.workspace import store

_SHINGLE_WORDS = 3
_BANDS = 8
_HASHES_PER_BAND = 8


def text_id() -> Column:
    """Return a hash of the sanitized ``text``, shared by all exact duplicates."""
    return xxhash64(sanitized_text()).alias("text_id")


def copy_groups(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``text_id`` and ``group_id`` (its group's min ``text_id``)."""
    band_keys = map_texts(_lsh_band_keys, "array<long>").alias("keys")
    signatures = store(docs.select("doc_id", text_id(), band_keys), "signatures")
    bands = signatures.select("text_id", explode("keys").alias("key"))
    bounds = bands.groupBy("key").agg(
        F.min("text_id").alias("low"), F.max("text_id").alias("high")
    )
    edges = lookup_join(bands, bounds.filter("low != high"), ["key"]).filter(
        "text_id != low"
    )
    roots = components(
        store(edges.select("text_id", "low").distinct(), "copy-links"), "text_id"
    )
    with_roots = lookup_join(signatures.drop("keys"), roots, ["text_id"], "left")
    group_id = coalesce("component_id", "text_id").alias("group_id")
    return store(with_roots.select("doc_id", "text_id", group_id), "copy-groups")


def _lsh_band_keys(texts: pa.Array) -> pa.Array:
    shingles, counts = shingle_sets(texts, _SHINGLE_WORDS)
    shingles = shingles.astype(np.uint32)
    non_empty = np.flatnonzero(counts)
    starts = lengths_to_offsets(counts)[non_empty]
    salts = mix64(np.arange(1, _BANDS * _HASHES_PER_BAND + 1))
    min_hashes = np.zeros((len(texts), len(salts)), np.uint64)
    for column, multiplier in enumerate(salts.astype(np.uint32) | 1):
        min_hashes[non_empty, column] = np.minimum.reduceat(
            shingles * multiplier, starts
        )
    bands = mix64(min_hashes + salts).reshape(len(texts), _BANDS, _HASHES_PER_BAND)
    return to_list_array(bands.sum(axis=2).view(np.int64))
