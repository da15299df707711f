"""Pack tokenised documents into training sequences with the minimum bin slack heuristic.

Documents are split only if they exceed the sequence capacity. Chunks of equal length are
interchangeable, so packing is planned on the length histogram, whose size is bounded by the
capacity regardless of corpus size. Each chunk is then assigned a slot by its rank within its length.
See Gupta and Ho, "A New Heuristic Algorithm for the One-Dimensional Bin-Packing Problem" (1999).
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    struct,
    when,
)
from pyspark.sql.types import StructType

from quotemill.llm.bpe import BytePairEncoder
from quotemill.llm.texts import (
    SLICE_BYTES,
    lengths_to_offsets,
    concat_ranges,
    slice_batch,
    to_binary,
    sanitized_text,
)
from quotemill.operators.joins import broadcast_if_small
from quotemill.operators.ordering import (
    with_global_row_number,
    with_group_row_number,
    with_running_sums_and_lags,
)
from quotemill.workspace import checkpoint, repartition_for_compute

_CHUNK_SCHEMA = "start long, length long, doc_tokens long, ids binary"
_SLOT_FIELDS = (
    "length",
    "first_rank",
    "last_rank",
    "per_sequence",
    "first_sequence",
    "offset",
)


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int,
    keep_columns: Sequence[str] = (),
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_id``, and split into chunks of up to ``capacity`` tokens.

    Each chunk has ``doc_id``, the ``keep_columns``, ``start`` (its token offset in the document),
    ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit integers). A null or empty
    text yields only ``eos_id``. Every row is treated as a document, even with a null or duplicate
    id, because a data mix repeats documents on purpose.
    """
    encoder = BytePairEncoder(tokenizer_file)
    docs = docs.select("doc_id", *keep_columns, sanitized_text())
    schema = StructType([*docs.drop("text").schema, *StructType.fromDDL(_CHUNK_SCHEMA)])

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_batch(batch["text"], 2 * SLICE_BYTES):
                encoded = encoder.encode(batch["text"][row_slice])
                offsets = encoded.offsets.to_numpy()
                token_ids = np.insert(
                    encoded.values.to_numpy(), offsets[1:], eos_id
                ).astype("<u4")
                doc_lengths = np.diff(offsets).astype(np.int64) + 1
                chunk_counts = -(-doc_lengths // capacity)
                doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
                starts = concat_ranges(0, chunk_counts) * capacity
                lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
                chunk_columns = (
                    starts,
                    lengths,
                    doc_lengths[doc_indices],
                    to_binary(token_ids, lengths_to_offsets(lengths)),
                )
                doc_metadata = batch[row_slice].drop_columns("text").take(doc_indices)
                yield pa.record_batch(
                    [*doc_metadata.columns, *chunk_columns], schema.names
                )

    return docs.mapInArrow(chunk_batches, schema)


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    order_by: str | None = None,
    phase_size: int = 16_384,
) -> DataFrame:
    """Add or replace each chunk's 0-based ``sequence_id`` and its ``offset`` in that sequence.

    ``chunks`` needs ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``. Chunks are packed
    contiguously, longest first. Equal-length chunks are assigned in ``doc_id``, ``start`` order.

    To preserve a curriculum, pass its sort column as ``order_by``. Each *phase* of ``phase_size``
    consecutive chunks is then packed independently, and its sequences follow the previous phase's.
    """
    df = chunks.select("length", struct("*").alias("piece"), lit(0).alias("phase"))
    df = df.withColumn("arrival", monotonically_increasing_id())
    if order_by is not None:
        numbered = with_global_row_number(
            checkpoint(df), [col("piece")[order_by], "arrival"], "step"
        )
        df = numbered.withColumn("phase", expr(f"int((step - 1) DIV {phase_size})"))
    group_keys = ["phase", "length"]
    ranked = with_group_row_number(
        df, group_keys, ["piece.doc_id", "piece.start", "arrival"], "rank"
    )
    slots = _plan_phases(ranked.groupBy(*group_keys).count(), capacity)
    assigned = ranked.join(slots, group_keys).filter(
        "rank BETWEEN first_rank AND last_rank"
    )
    position_columns = {
        "sequence_id": expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        "offset": expr("`offset` + (rank - first_rank) % per_sequence * length"),
    }
    input_columns = {name: col("piece")[name] for name in chunks.columns}
    return assigned.select(
        *(
            column.alias(name)
            for name, column in (input_columns | position_columns).items()
        )
    )


def _plan_phases(histograms: DataFrame, capacity: int) -> DataFrame:
    """Plan the slots of each phase on the executors, from its ``count`` per ``length``."""

    def plan_phase(histogram: pa.Table) -> pa.Table:
        counts = dict(
            zip(histogram["length"].to_pylist(), histogram["count"].to_pylist())
        )
        slots = pa.table(
            list(np.array(list(_assign_slots(counts, capacity))).T), _SLOT_FIELDS
        )
        return slots.append_column(
            "phase", pa.repeat(histogram["phase"][0], len(slots))
        )

    schema = ", ".join(["phase int", *(f"{name} long" for name in _SLOT_FIELDS)])
    slots = checkpoint(
        repartition_for_compute(histograms, "phase")
        .groupBy("phase")
        .applyInArrow(plan_phase, schema)
    )
    end_sequence = expr(
        "first_sequence + (last_rank - first_rank + 1) DIV per_sequence"
    )
    phases = slots.groupBy("phase").agg(
        F.max(end_sequence).alias("sequences"), lit(0).alias("whole")
    )
    phases = with_running_sums_and_lags(
        phases, ["whole"], ["phase"], sums={"reached": col("sequences")}
    )
    first_sequence = expr("first_sequence + reached - sequences")
    numbered = slots.join(phases, "phase").withColumn("first_sequence", first_sequence)
    return broadcast_if_small(numbered.select("phase", *_SLOT_FIELDS), slots.count())


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into rows of ``sequence_id``, ``tokens``, chunk ``offsets`` and ``ids``.

    Each sequence is padded to ``capacity`` unless its token count is a power of two.
    """
    chunks = array_sort(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), chunks
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = (
        when(bit_count("tokens") == 1, col("tokens")).otherwise(capacity).cast("int")
    )
    padded = rpad(token_ids, 4 * padded_length, lit(pad_id.to_bytes(4, "little")))
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", "tokens", offsets, padded.alias("ids"))


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (multisets of lengths) and repeat counts that cover the histogram.

    Each pattern takes the longest remaining chunk, fills the leftover capacity as tightly as
    possible, and repeats while enough chunks remain. This leaves one of its lengths less than half
    as frequent and too rare to fill a sequence, so there are at most a few patterns per length.
    """
    if not histogram.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    remaining = Counter(histogram)
    lengths = sorted(histogram)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = Counter([longest]) + solve_subset_sum(
            lengths, remaining, capacity - longest
        )
        remaining[longest] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]
        yield pattern, repeats


def solve_subset_sum(
    lengths: Sequence[int], counts: Mapping[int, int], capacity: int
) -> Counter:
    """Return the multiset of the sorted ``lengths`` with the largest sum not exceeding ``capacity``.

    Bit ``n`` of ``reachable`` is set if some subset of chunks sums to ``n``. Long chunks are tried
    first, which saves the short ones for gaps that nothing else can fill.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        history.append((length, reachable))
        for _ in range(min(counts[length], capacity // length)):
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    while total:
        length, prev_reachable = history.pop()
        while not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _assign_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield ``_SLOT_FIELDS`` rows that map each length's rank ranges to sequences."""
    assigned_counts, first_sequence = Counter(), 0
    for pattern, repeats in plan_sequences(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += count * repeats
            yield length, first_rank, assigned_counts[
                length
            ], count, first_sequence, offset
            offset += count * length
        first_sequence += repeats
