"""Load landing zones as DataFrames with one row per file, and open those files on executors.

A files DataFrame has an ID, ``file_path`` and the raw bytes in ``content``. The ID can be any
orderable type; for files read from a directory it is the path. Directory reads also include
``size``, which scans can filter on without reading the content, and ``location``, which replaces
``content`` when a task must open the file itself because it is too large to inline in a row or
because Spark's scan skips it.

Python handles only what Spark has no reader for: opening archives and splitting the bytes into
blocks of bounded size. The blocks are parsed entirely in Spark.
"""

from __future__ import annotations

import io
import json
import logging
import lzma
import re
import struct
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import chain, islice
from time import time_ns
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    timestamp_millis,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill import filesystem
from quotemill.sources.tables import read_parquet
from quotemill.workspace import (
    checkpoint,
    repartition_for_compute,
    create_scratch_folder,
)

log = logging.getLogger(__name__)

# Each block becomes one row, which grows several times larger when parsed.
BLOCK_BYTES = 128 * 2**10
MAX_INLINE_BYTES = 16 * 2**20
FOLDER_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

_BATCH_BYTES = 4 * 2**20
# Marker files, checksums and staging directories that Spark and Hadoop write alongside data.
_BOOKKEEPING = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\.spark-staging-.*|\..*\.crc"
)

# Exceptions that the ZIP and Parquet libraries raise on corrupt or malformed input.
_FORMAT_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class Unreadable(Exception):
    """Raised when a file is corrupt or not in the expected format."""


class StorageError(Exception):
    """Raised when a read from storage fails. Fails the task so that the file isn't skipped."""


@contextmanager
def reading() -> Iterator[None]:
    """Re-raise format errors from reading an :func:`open_file` stream as :class:`Unreadable`."""
    try:
        yield
    except _FORMAT_ERRORS as error:
        if getattr(error, "errno", None):
            raise
        raise Unreadable(str(error) or type(error).__name__) from error


def read_landing(
    spark: SparkSession,
    path: str,
    packed: bool = False,
    id_column: str = "file_id",
    max_inline_bytes: int | None = None,
) -> DataFrame:
    """Read a single file, or a directory recursively, into a files DataFrame.

    If ``packed`` is set, ``path`` is a Parquet table that already has one row per file.
    """
    if packed:
        return read_parquet(spark, path)
    listing_df = _scan_folder(spark, path)
    if max_inline_bytes is None:
        max_inline_bytes = get_max_inline_bytes(spark, path)
    files_df = build_files_df(listing_df, id_column, max_inline_bytes)
    return files_df.unionByName(
        _build_skipped_files_df(listing_df, path).withColumnRenamed(
            "file_id", id_column
        )
    )


def get_max_inline_bytes(spark: SparkSession, path: str) -> int:
    """Return the size limit for files at ``path`` that Spark's scan inlines into a single row.

    Tasks stream larger files through Arrow. If Arrow has no client for the storage system, Spark
    reads every file, which loads each one fully into memory and fails on files over 2 GiB.
    """
    try:
        task_filesystem(filesystem.qualify_path(spark, path))
    except (OSError, pa.ArrowException) as error:
        log.warning(
            "Files in %s are read whole, as they can't be streamed: %s", path, error
        )
        return sys.maxsize
    return MAX_INLINE_BYTES


def list_skipped_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the files at ``path`` that Spark's batch and streaming readers silently skip.

    These are empty files and files with a path component that starts with ``_`` or ``.``.
    """
    return _build_skipped_files_df(_scan_folder(spark, path), path)


def warn_of_hidden_files(spark: SparkSession, path: str) -> None:
    """Log a warning for each hidden file that Spark's built-in readers will skip."""
    for file in _find_hidden_files(spark, str(path)):
        log.warning(
            "%s isn't read, because a name on its path starts with _ or .", file.path
        )


def _scan_folder(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    return reader.load(filesystem.require_path(spark, path))


def _build_skipped_files_df(listing_df: DataFrame, path: str) -> DataFrame:
    spark = listing_df.sparkSession
    schema = "path string, millis long, size long"
    hidden_records = map(_serialize_file_metadata, _find_hidden_files(spark, str(path)))
    first_hidden = list(islice(hidden_records, 1))
    if first_hidden or filesystem.count_input_files(listing_df) > listing_df.count():
        scratch_dir = create_scratch_folder(spark, "listing")
        hidden_path, listed_path = (
            filesystem.join(scratch_dir, name) for name in ("hidden", "listed")
        )
        filesystem.write_lines(spark, hidden_path, chain(first_hidden, hidden_records))
        filesystem.write_input_files(listing_df, listed_path)
        uri = regexp_replace(
            replace("value", lit("+"), lit("%2B")), r"\A(\w+):///", "$1:/"
        )
        input_files_df = spark.read.text(listed_path).select(
            url_decode(uri), lit(None), lit(0)
        )
        all_files_df = (
            spark.read.json(hidden_path, schema)
            .union(input_files_df)
            .groupBy("path")
            .max()
        )
        skipped_df = all_files_df.toDF("path", "millis", "size").join(
            listing_df, "path", "left_anti"
        )
        skipped_df = checkpoint(repartition_for_compute(skipped_df, "path"))
    else:
        skipped_df = spark.createDataFrame([], schema).limit(0)
    is_empty = col("size") == 0
    return skipped_df.select(
        col("path").alias("file_id"),
        col("path").alias("file_path"),
        timestamp_millis(coalesce("millis", lit(time_ns() // 10**6))).alias(
            "received_at"
        ),
        "size",
        when(is_empty, lit(b"")).alias("content"),
        when(~is_empty, col("path")).alias("location"),
    )


def _find_hidden_files(
    spark: SparkSession, pattern: str
) -> Iterator[filesystem.FileEntry]:
    """Yield files with a hidden path component, globbing each level to avoid listing the rest."""

    def walk_files(
        entries: Iterable[filesystem.FileEntry],
    ) -> Iterator[filesystem.FileEntry]:
        for entry in entries:
            if _BOOKKEEPING.fullmatch(entry.name):
                continue
            if entry.is_folder:
                yield from walk_files(filesystem.entries_in(spark, entry.path))
            else:
                yield entry

    matched_files = (
        entry
        for entry in filesystem.glob_entries(spark, pattern)
        if not entry.is_folder
    )
    yield from walk_files(
        file for file in matched_files if file.name.startswith(("_", "."))
    )
    while any(filesystem.glob_entries(spark, pattern)):
        yield from walk_files(
            filesystem.glob_entries(spark, filesystem.join(pattern, "[_.]*"))
        )
        pattern = filesystem.join(pattern, "[^_.]*")


def _serialize_file_metadata(file: filesystem.FileEntry) -> str:
    modified_millis = file.status.getModificationTime()
    size = file.status.getLen()
    return json.dumps({"path": file.path, "millis": modified_millis, "size": size})


def build_files_df(
    listing_df: DataFrame,
    id_column: str = "file_id",
    max_inline_bytes: int = MAX_INLINE_BYTES,
) -> DataFrame:
    """Build a files DataFrame from a scan of Spark's ``binaryFile`` source."""
    metadata_columns = [
        col("path").alias(id_column),
        col("path").alias("file_path"),
        col("modificationTime").alias("received_at"),
        col("length").alias("size"),
    ]
    small_files_df = listing_df.where(col("length") <= max_inline_bytes).select(
        *metadata_columns, "content"
    )
    large_files_df = listing_df.where(col("length") > max_inline_bytes)
    large_files_df = large_files_df.select(
        *metadata_columns, col("path").alias("location")
    )
    return small_files_df.unionByName(large_files_df, allowMissingColumns=True)


def task_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow filesystem and path for use on executors."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"\Afile:/+", "/", uri)
    return fs.FileSystem.from_uri(quote(re.sub(r"\As3[an]:", "s3:", uri), safe="/:@"))


class _StoredFile(io.RawIOBase):
    """Seekable reader for a file in storage. Any access failure raises :class:`StorageError`.

    The position is tracked locally so that invalid offsets in a corrupt file never reach storage.
    """

    def __init__(self, location: str) -> None:
        self._location, self._position = location, 0
        with self._fetching():
            arrow_fs, path = task_filesystem(location)
            self._file = arrow_fs.open_input_file(path)
            self._size = self._file.size()

    @contextmanager
    def _fetching(self) -> Iterator[None]:
        try:
            yield
        except Exception as error:
            raise StorageError(f"Could not fetch {self._location}: {error}") from error

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = max((0, self._position, self._size)[whence] + offset, 0)
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        num_bytes = max(min(len(buffer), self._size - self._position), 0)
        with self._fetching():
            buffer[:num_bytes] = (
                self._file.read_at(num_bytes, self._position) if num_bytes else b""
            )
        self._position += num_bytes
        return num_bytes


def open_file(row: dict) -> BinaryIO:
    """Open one row of a files DataFrame as a seekable binary stream."""
    if row.get("location") is not None:
        return io.BufferedReader(_StoredFile(row["location"]), _BATCH_BYTES)
    if row["content"] is None:
        raise Unreadable("The file has no content")
    return io.BytesIO(row["content"])


def iter_line_blocks(
    stream: BinaryIO, block_bytes: int, initial_bytes: bytes = b""
) -> Iterator[bytes]:
    """Split text at line boundaries into blocks of roughly ``block_bytes``."""
    sources = io.BytesIO(initial_bytes), stream
    buffer, boundary = bytearray(), 0
    for chunk in chain(
        *(iter(partial(source.read, block_bytes), b"") for source in sources)
    ):
        if boundary and len(buffer) >= block_bytes:
            yield bytes(buffer[:boundary])
            buffer, boundary = buffer[boundary:], 0
        search_start = max(len(buffer) - 1, 0)
        buffer += chunk
        # A trailing carriage return may be the first half of a CRLF.
        boundary = max(
            boundary,
            buffer.rfind(b"\n", search_start) + 1,
            buffer.rfind(b"\r", search_start, -1) + 1,
        )
    if buffer:
        yield bytes(buffer)


def expand_files(
    files_df: DataFrame,
    passthrough_columns: Sequence[str],
    expand_fn: Callable[[dict], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Flat-map ``expand_fn`` over the files, prepending ``passthrough_columns`` to each output row.

    ``expand_fn`` receives those columns plus the ones :func:`open_file` needs. Any ``schema``
    fields it omits are null. Output is emitted in small batches, so task memory doesn't depend on
    how much data a file expands to.
    """
    output_schema = StructType(
        [*files_df.select(*passthrough_columns).schema, *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            passthrough_values = {name: file[name] for name in passthrough_columns}
            for row in expand_fn(file):
                rows.append(passthrough_values | row)
                buffered_bytes += sum(map(_estimate_size, row.values()))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    source_columns = [
        name for name in ("content", "location") if name in files_df.columns
    ]
    return files_df.select(*passthrough_columns, *source_columns).mapInArrow(
        expand_batches, output_schema
    )


def _estimate_size(value: object) -> int:
    if isinstance(value, list):
        return sum(map(len, filter(None, value))) + 8 * len(value)
    return len(value) if isinstance(value, (bytes, str)) else 8
