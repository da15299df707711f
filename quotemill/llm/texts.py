"""Vectorised operations on text batches, avoiding per-word Python loops in tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import DataType

# Bounds task memory, since intermediate arrays use tens of bytes per byte of text.
SLICE_BYTES = 2 << 20


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def slice_batch(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of at most ``max_bytes`` plus one text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(ends // max_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a batch function to ``text`` as an Arrow UDF. It must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[part]) for part in slice_batch(texts, max_bytes)]
        )

    return arrow_udf(apply, return_type)(sanitized_text())


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their boundary offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    if not len(strings) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(strings) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from bytes and offsets. This is the inverse of ``to_bytes``."""
    return to_binary(data, offsets).view(pa.string())


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return the raw bytes of each segment of ``values`` between consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows between consecutive offsets. Empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function for 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across machines."""
    data, offsets = to_bytes(strings)
    indexed_bytes = concat_ranges(1, np.diff(offsets)) << 8 | data
    return mix64(segment_sums(mix64(indexed_bytes), offsets))


class WordBatch(NamedTuple):
    """Dictionary-encoded words of a text batch, so each distinct word is processed only once."""

    distinct: pa.Array
    codes: np.ndarray
    """Index into ``distinct`` for each word, in text order."""
    offsets: np.ndarray
    """Boundary offsets of each text's words in ``codes``."""

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Split texts on ASCII whitespace."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> WordBatch:
        """Build a batch from one list of strings per text, dropping empty strings."""
        strings = lists.flatten()
        encoded = pc.dictionary_encode(strings)
        empty_idx = np.flatnonzero(pc.binary_length(strings).to_numpy() == 0)
        offsets = lengths_to_offsets(pc.list_value_length(lists).to_numpy())
        codes = np.delete(encoded.indices.to_numpy(), empty_idx)
        return cls(
            encoded.dictionary, codes, offsets - np.searchsorted(empty_idx, offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """Number of words in each text."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """Row index of the source text for each word, in text order."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per distinct word, over the words of each text."""
        return segment_sums(values.take(self.codes, axis=0), self.offsets)


def count_row_code_pairs(rows: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct (row, 32-bit code) pairs and their counts."""
    pairs, counts = np.unique(rows << 32 | codes.astype(np.uint32), return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
