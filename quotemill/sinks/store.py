"""Partitioned Parquet tables with incremental, idempotent loads.

Both store types read only the partitions affected by a load, and neither supports concurrent
writers. ``partition`` is a non-null, low-cardinality integer derived from a row's key.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import count, starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    month,
    pmod,
    row_number,
    when,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from quotemill import filesystem
from quotemill.filesystem import join
from quotemill.operators.joins import broadcast_if_small
from quotemill.sinks.guard import check_no_input_overlap
from quotemill.workspace import cached

_PART, _SLOT = "part", "slot"
# A segment is not compacted while it has at least this many times the rows of the next one.
_SEGMENT_RATIO = 4


def month_partition(date_col: Column) -> Column:
    """Partition by the month of a date, as ``yyyyMM``."""
    return year(date_col) * 100 + month(date_col)


def bucket_partition(keys: Sequence[Column | str], num_buckets: int) -> Column:
    """Partition by a hash of ``keys``. A store must keep the bucket count it was created with."""
    return pmod(xxhash64(*keys), lit(num_buckets))


def _get_affected_partitions(df: DataFrame, partition: Column) -> list[str]:
    return [str(part) for (part,) in df.select(partition).distinct().collect()]


def _rebalance_by_partition(df: DataFrame, partition: Column) -> DataFrame:
    # Unlike a repartition, a rebalance splits a partition that is too large for one task.
    return df.withColumn(_PART, partition.cast("int")).hint("rebalance", _PART)


def _list_stored_partitions(spark: SparkSession, folder: str) -> list[str]:
    entries = (name.partition("=") for name in filesystem.list_names(spark, folder))
    return [value for column, _, value in entries if column == _PART]


class _Segment(NamedTuple):
    """The slot directory and row count of one write to a partition."""

    slot: int
    rows: int


class _Commit(NamedTuple):
    """A snapshot after the ``number``-th load, listing each partition's segments oldest first."""

    number: int
    load_id: str
    schema: dict
    segments: dict[str, list[_Segment]]


class MergeStore:
    """A merge-on-read table that supports upserts on unique, non-null ``keys``.

    A load writes only its own rows, as a new segment in each affected partition. These supersede
    older rows with the same key. Segments of similar size are compacted on write, so segment count
    and write amplification grow only logarithmically with partition size.

    New segments are written to free slots under ``data`` and published by a file in ``commits``.
    Loads are therefore atomic for readers, and a failed load leaves the table unchanged. Always
    use :meth:`read`, since the folder also contains superseded rows and unreferenced slots.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keys: Sequence[str], partition: Column
    ) -> None:
        check_no_input_overlap(spark, folder)
        self._spark = spark
        self._folder = folder
        self._data = join(folder, "data")
        self._keys = list(keys)
        self._partition = partition

    def has_load(self, load_id: str) -> bool:
        """Return whether the load with this ID has been committed."""
        if not re.fullmatch(r"\w[\w.-]*", load_id):
            raise ValueError(
                f"A load's name may hold only letters, digits and _.-: {load_id!r}"
            )
        attempts = filesystem.list_names(
            self._spark, join(self._folder, "loads", load_id)
        )
        commits = (
            self._commit(int(version)) for version in attempts if version.isdigit()
        )
        return any(commit and commit.load_id == load_id for commit in commits)

    def read(self) -> DataFrame:
        """Read the latest snapshot. The result stays valid throughout the next load."""
        commit = self._last_commit()
        if commit is None:
            raise FileNotFoundError(f"Nothing has been loaded into {self._folder} yet")
        return self._visible(commit.schema, commit.segments)

    def upsert(self, load_id: str, df: DataFrame) -> None:
        """Insert or replace rows by key, unless this load is already committed."""
        self.merge(load_id, df, None)

    def merge(
        self,
        load_id: str,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame] | None,
    ) -> None:
        """Merge ``changes`` into the table, unless this load is already committed.

        ``changes`` has the table's columns and one row per key. ``merge_fn`` takes the stored rows
        for those keys and the changes, and returns the rows to write. Omitted rows are unchanged.
        """
        if self.has_load(load_id):
            return
        previous = self._last_commit() or _Commit(0, "", changes.schema.jsonValue(), {})
        if not _list_stored_partitions(self._spark, self._data):
            # On the initial load, discover the partitions from the written output.
            self._write(changes, {})
            segments = dict.fromkeys(
                _list_stored_partitions(self._spark, self._data), [_Segment(0, 0)]
            )
            counts = self._counts(self._visible(previous.schema, segments))
            self._note(
                previous,
                load_id,
                {p: [_Segment(0, size)] for p, size in counts.items()},
            )
            return
        with cached(changes):
            merged = (
                merge_fn(self._stored_for(previous, changes), changes)
                if merge_fn
                else changes
            )
            with cached(merged):
                self._note(
                    previous, load_id, previous.segments | self._add(previous, merged)
                )

    def replace(self, load_id: str, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, unless this load is already committed."""
        if self.has_load(load_id):
            return
        previous = self._last_commit() or _Commit(0, "", df.schema.jsonValue(), {})
        with cached(df):
            counts = self._counts(df)
            slots = _find_free_slots(previous, counts)
            self._write(df, slots)
        segments = {
            part: [_Segment(slots[part], size)] for part, size in counts.items()
        }
        self._note(previous, load_id, segments)

    def _stored_for(self, commit: _Commit, df: DataFrame) -> DataFrame:
        counts = self._counts(df)
        affected = {
            part: commit.segments[part] for part in counts if part in commit.segments
        }
        keys = broadcast_if_small(df.select(*self._keys), sum(counts.values()))
        stored = self._visible(
            commit.schema, affected, lambda s: s.join(keys, self._keys, "semi")
        )
        return stored.select(*df.columns)

    def _add(self, previous: _Commit, df: DataFrame) -> dict[str, list[_Segment]]:
        """Write one segment per partition, compacting recent ones below the size ratio into it."""
        sizes, retained, to_compact = self._counts(df), {}, {}
        for part in sizes:
            retained[part] = list(previous.segments.get(part, ()))
            while (
                retained[part]
                and retained[part][-1].rows < _SEGMENT_RATIO * sizes[part]
            ):
                sizes[part] += retained[part][-1].rows
                to_compact[part] = [retained[part].pop(), *to_compact.get(part, ())]
        if to_compact:
            existing = self._visible(previous.schema, to_compact)
            df = df.unionByName(existing.join(df, self._keys, "left_anti"))
        slots = _find_free_slots(previous, sizes)
        self._write(df, slots)
        if to_compact:
            compacted = {part: [_Segment(slots[part], 0)] for part in to_compact}
            sizes |= self._counts(self._visible(previous.schema, compacted))
        return {
            part: [*retained[part], _Segment(slots[part], size)]
            for part, size in sizes.items()
        }

    def _counts(self, df: DataFrame) -> dict[str, int]:
        return {
            str(part): size
            for part, size in df.groupBy(self._partition).count().collect()
        }

    def _write(self, df: DataFrame, slots: dict[str, int]) -> None:
        slot_col = lit(0)
        for slot in set(slots.values()) - {0}:
            parts = [int(part) for part in slots if slots[part] == slot]
            slot_col = when(col(_PART).isin(parts), slot).otherwise(slot_col)
        rebalanced = _rebalance_by_partition(df, self._partition).withColumn(
            _SLOT, slot_col
        )
        writer = rebalanced.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(_PART, _SLOT).parquet(self._data)

    def _visible(
        self,
        schema: dict,
        segments: dict[str, list[_Segment]],
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the latest row per key from ``segments``, optionally applying ``key_filter``."""
        reader = self._spark.read.schema(StructType.fromJson(schema))

        def read_layer(parts: Iterable[str], index: int) -> DataFrame:
            slots = (
                (part, s.slot) for part in parts for s in segments[part][index:][:1]
            )
            paths = [
                join(self._data, f"{_PART}={part}", f"{_SLOT}={slot}")
                for part, slot in slots
            ]
            return key_filter(reader.parquet(*paths))

        delta_parts = [part for part in segments if len(segments[part]) > 1]
        base_only = read_layer(segments.keys() - delta_parts, 0)
        if not delta_parts:
            return base_only
        indices = range(1, max(len(segments[part]) for part in delta_parts))
        layers = (
            read_layer(delta_parts, i).withColumn("_layer", lit(i)) for i in indices
        )
        deltas = reduce(DataFrame.union, layers)
        row_num = row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc("_layer"))
        )
        latest = (
            deltas.withColumn("_layer", row_num).filter("_layer = 1").drop("_layer")
        )
        unchanged = read_layer(delta_parts, 0).join(deltas, self._keys, "left_anti")
        return base_only.unionByName(unchanged).unionByName(latest)

    def _note(
        self, previous: _Commit, load_id: str, segments: dict[str, list[_Segment]]
    ) -> None:
        """Commit a load, first indexing its commit number by load ID to avoid log scans."""
        commit = _Commit(previous.number + 1, load_id, previous.schema, segments)
        attempt_path = join(self._folder, "loads", load_id, str(commit.number))
        if not filesystem.exists(self._spark, attempt_path):
            filesystem.write_note(self._spark, attempt_path)
        filesystem.write_note(
            self._spark, self._path(commit.number), json.dumps(commit._asdict())
        )

    def _path(self, version: int) -> str:
        return join(self._folder, "commits", f"{version:010d}")

    def _commit(self, version: int) -> _Commit | None:
        if not filesystem.exists(self._spark, self._path(version)):
            return None
        commit = _Commit(
            **json.loads(filesystem.read_text(self._spark, self._path(version)))
        )
        segments = {
            part: list(starmap(_Segment, raw)) for part, raw in commit.segments.items()
        }
        return commit._replace(segments=segments)

    def _last_commit(self) -> _Commit | None:
        """Find the latest commit by exponential search, relying on consecutive commit numbers."""

        def is_missing(version: int) -> bool:
            return not filesystem.exists(self._spark, self._path(version))

        upper = next(2**power for power in count() if is_missing(2**power))
        if upper == 1 and any(
            filesystem.glob_entries(self._spark, f"{self._path(1)}+*")
        ):
            raise ValueError(
                f"{self._folder} is a store of an earlier layout; load a new one"
            )
        return self._commit(
            bisect_left(range(upper), True, upper // 2 + 1, key=is_missing) - 1
        )


def _find_free_slots(commit: _Commit, parts: Iterable[str]) -> dict[str, int]:
    used_slots = {
        part: {s.slot for s in commit.segments.get(part, ())} for part in parts
    }
    return {
        part: next(s for s in count() if s not in used)
        for part, used in used_slots.items()
    }


class AppendStore:
    """An append-only table that keeps the first row per key and is readable as plain Parquet.

    Existing data is never rewritten, and retrying a failed load appends only the missing rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, partition: Column, schema: StructType
    ) -> None:
        check_no_input_overlap(spark, folder)
        self._spark = spark
        self._folder = folder
        self._partition = partition
        self._schema = schema

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Read the current table, pruned to the partitions of the rows in ``around`` if given."""
        parts = set(_list_stored_partitions(self._spark, self._folder))
        if parts and around is not None:
            parts &= set(_get_affected_partitions(around, self._partition))
        paths = [join(self._folder, f"{_PART}={part}") for part in sorted(parts)]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def append_unseen(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose ``keys`` are not stored yet. ``df`` must already be deduplicated."""
        if not _list_stored_partitions(self._spark, self._folder):
            self._append(df)
            return
        with cached(df):
            self._append(df.join(self.read(around=df), list(keys), "left_anti"))

    def _append(self, df: DataFrame) -> None:
        rebalanced = _rebalance_by_partition(
            df.select(*self._schema.names), self._partition
        )
        rebalanced.write.mode("append").partitionBy(_PART).parquet(self._folder)
