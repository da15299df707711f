"""Per-document shingle (word n-gram) sets, ordered by document frequency.

A shingle is identified by a 56-bit hash. Its *key* is that hash prefixed with a 7-bit logarithm of
its document frequency, so sorting keys puts the rarest first. Frequencies are computed over the
whole corpus. Shingles are shuffled as packed arrays because there are as many of them as words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from quotemill.llm.texts import (
    WordBatch,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    slice_batch,
    to_binary,
    to_bytes,
    sanitized_text,
)
from quotemill.llm.vectors import to_list_array
from quotemill.workspace import get_shuffle_partitions

PARITY_WORDS = 8
_HASH_BITS = 56
_SHINGLES_PER_BUCKET = 1_000_000
# Maximum number of frequent shingles to precount and broadcast (4 MiB).
_MAX_COMMON_SHINGLES = 1 << 18
# Minimum document frequency within one batch slice for a shingle to be a precount candidate.
_COMMON_SLICE_THRESHOLD = 4
_PACKED_PAIRS_SCHEMA = "bucket int, doc_ids binary, values binary"
_SHINGLE_SETS_SCHEMA = "doc_id long, size long, unique long, prefix array<long>, parity array<long>, shared binary"


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated hashes of each text's distinct shingles, and the count per text.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = WordBatch.of(pc.ascii_lower(texts))
    starts = lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = hash_strings(words.distinct)[
        words.codes
    ]
    rolling = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        rolling *= np.uint64(0x9E3779B97F4A7C15)
        rolling += padded[shift : shift + len(rolling)]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = (
        mix64(rolling[concat_ranges(starts[:-1], counts)]) >> (64 - _HASH_BITS)
    ).view(np.int64)

    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    duplicates = np.setdiff1d(np.flatnonzero(np.diff(hashes) == 0) + 1, offsets)
    return np.delete(hashes, duplicates), np.diff(
        offsets - np.searchsorted(duplicates, offsets)
    )


def build_shingle_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Build one shingle-set row per document. Each ``doc_id`` must be unique.

    ``size`` is the shingle count and ``unique`` is the number found in no other document. Unique
    shingles sort first and cannot match, so ``shared`` lists only the remaining keys. ``prefix``
    holds the leading keys of ``shared``; any set that meets the similarity ``threshold`` contains
    at least one of them. If the unique shingles alone rule out a match, as they do for most
    documents, both lists are empty.

    ``parity`` is a 512-bit bitmap marking the key classes with an odd count in ``shared``.
    """
    docs = docs.select("doc_id", sanitized_text())
    total, common, common_counts = _precount_shingles(docs, width)
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_buckets = n_partitions * math.ceil(
        (total + 1) / (n_partitions * _SHINGLES_PER_BUCKET)
    )
    common_bc = docs.sparkSession.sparkContext.broadcast(
        (pd.Index(common), common_counts)
    )

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_batch(batch["text"]):
                hashes, sizes = shingle_sets(batch["text"][part], width)
                # Encode each document's size as a negative value alongside its shingles.
                values = np.insert(hashes, lengths_to_offsets(sizes)[:-1], -1 - sizes)
                doc_ids = np.repeat(batch["doc_id"][part].to_numpy(), sizes + 1)
                # Sizes and common shingles need no counting. Bucket them by doc_id to avoid skew.
                use_doc_id = (values < 0) | (
                    common_bc.value[0].get_indexer(values) >= 0
                )
                yield _pack_pairs(
                    np.where(use_doc_id, doc_ids, values), n_buckets, doc_ids, values
                )

    def count_shingles(packed: pa.Table) -> pa.Table:
        doc_ids, values = _unpack_pairs(packed)
        codes, distinct = pd.factorize(values)
        frequencies = np.bincount(codes)
        common_idx = common_bc.value[0].get_indexer(distinct)
        frequencies[common_idx >= 0] = common_bc.value[1][common_idx[common_idx >= 0]]
        log_frequencies = (2 * np.log2(frequencies)).astype(np.int64)
        keys = np.where(
            distinct < 0, distinct, log_frequencies << _HASH_BITS | distinct
        )
        mask = ((distinct < 0) | (frequencies > 1))[codes]
        return pa.table(
            _pack_pairs(doc_ids[mask], n_buckets, doc_ids[mask], keys[codes[mask]])
        )

    def group_by_bucket(packed: DataFrame) -> GroupedData:
        return packed.repartitionById(n_partitions, "bucket").groupBy("bucket")

    counted = group_by_bucket(
        docs.mapInArrow(emit_shingles, _PACKED_PAIRS_SCHEMA)
    ).applyInArrow(count_shingles, _PACKED_PAIRS_SCHEMA)
    return group_by_bucket(counted).applyInArrow(
        lambda packed: _assemble_sets(packed, threshold), _SHINGLE_SETS_SCHEMA
    )


def _precount_shingles(
    docs: DataFrame, width: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the total shingle count, the most common shingles and their frequency lower bounds."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_batch(batch["text"]):
                hashes, _ = shingle_sets(batch["text"][part], width)
                distinct, counts = np.unique(hashes, return_counts=True)
                frequent = counts >= _COMMON_SLICE_THRESHOLD
                arrays = np.append(distinct[frequent], -1), np.append(
                    counts[frequent], len(hashes)
                )
                yield pa.record_batch(list(arrays), ["shingle", "count"])

    counts = docs.select("text").mapInArrow(count_shingles, "shingle long, count long")
    totals = counts.groupBy("shingle").agg(F.sum("count").alias("count"))
    most_common = (
        totals.orderBy(desc("count"), "shingle")
        .limit(_MAX_COMMON_SHINGLES + 1)
        .toArrow()
    )
    # The first row is the sentinel shingle -1, which holds the total count.
    shingles, counts = (column.to_numpy() for column in most_common.columns)
    return int(counts[:1].sum()), shingles[1:], counts[1:]


def _pack_pairs(
    bucket_keys: np.ndarray, n_buckets: int, doc_ids: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack (doc_id, value) pairs into one row per destination bucket."""
    bucket_ids = (mix64(bucket_keys) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    buckets, counts = np.unique(bucket_ids, return_counts=True)
    offsets = lengths_to_offsets(counts)
    doc_ids = doc_ids[order]
    # Delta-encode the ids. Most deltas are zero, so they compress very well in the shuffle.
    deltas = np.diff(doc_ids, prepend=0)
    deltas[offsets[:-1]] = doc_ids[offsets[:-1]]
    packed = [to_binary(column, offsets) for column in (deltas, values[order])]
    return pa.record_batch(
        [buckets.astype(np.int32), *packed], ["bucket", "doc_ids", "values"]
    )


def _unpack_pairs(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    deltas, offsets = to_bytes(packed["doc_ids"].combine_chunks())
    sums = lengths_to_offsets(deltas.view(np.int64))
    offsets = offsets // 8
    doc_ids = sums[1:] - np.repeat(sums[offsets[:-1]], np.diff(offsets))
    return doc_ids, to_bytes(packed["values"].combine_chunks())[0].view(np.int64)


def _assemble_sets(packed: pa.Table, threshold: Fraction) -> pa.Table:
    doc_ids, keys = _unpack_pairs(packed)
    codes, doc_ids = pd.factorize(doc_ids)
    sizes = np.zeros(len(doc_ids), np.int64)
    sizes[codes[keys < 0]] = -1 - keys[keys < 0]
    shared_counts = np.bincount(codes) - 1
    min_overlap = np.maximum(
        -(-sizes * threshold.numerator // threshold.denominator), 1
    )
    prefix_lengths = np.maximum(shared_counts - min_overlap + 1, 0)

    key_idx = np.flatnonzero((keys >= 0) & (prefix_lengths[codes] > 0))
    key_idx = key_idx[np.lexsort((keys[key_idx], codes[key_idx]))]
    codes, keys = codes[key_idx], keys[key_idx]
    offsets = lengths_to_offsets(shared_counts * (prefix_lengths > 0))
    prefixes = keys[concat_ranges(offsets[:-1], prefix_lengths)]
    parity = np.zeros((len(doc_ids), PARITY_WORDS), np.int64)
    np.bitwise_xor.at(parity, (codes, (keys >> 6) % PARITY_WORDS), 1 << (keys & 63))
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "unique": sizes - shared_counts,
            "prefix": pa.ListArray.from_arrays(
                lengths_to_offsets(prefix_lengths), prefixes
            ),
            "parity": to_list_array(parity),
            "shared": to_binary(keys, offsets),
        }
    )
