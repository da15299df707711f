"""Read ZIP, Parquet and text quote files into a single DataFrame of numbered raw lines.

The format is detected from the file extension, case-insensitively. ZIP archives hold Latin-1 text
in their first ``.txt`` member, Parquet files hold the lines in their first column, and all other
files are read as Latin-1 text.
"""

from __future__ import annotations

import zipfile
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode, when

from quotemill.functions.text import has_suffix
from quotemill.layout import quote_prefixes
from quotemill.sources.landing import (
    BLOCK_BYTES,
    Unreadable,
    expand_files,
    iter_line_blocks,
    open_file,
    reading,
)
from quotemill.workspace import repartition_for_compute, store

_BLOCK_SCHEMA = "start long, lines array<string>, line_count long, problem string"
_PARQUET_BLOCK_ROWS = 1024
_MAX_BUFFERED_BLOCKS = 256


def file_kind() -> Column:
    """Derive the file format from the ``file_path`` extension: 'zip', 'parquet' or 'text'."""
    path = col("file_path")
    file_format = when(has_suffix(path, "zip"), "zip").when(
        has_suffix(path, "parquet"), "parquet"
    )
    return file_format.otherwise("text")


class UnpackResult(NamedTuple):
    """The lines and per-file read status from a single pass over quote files."""

    lines: DataFrame
    """``file_id``, ``line_no`` and ``line``."""
    files: DataFrame
    """``file_id``, ``file_path``, ``file_kind``, ``line_count`` and any ``problem``."""

    def unreadable(self) -> DataFrame:
        """Return the files that could not be read, with the error message in ``problem``."""
        return self.files.dropna(subset="problem").select(
            "file_id", "file_path", "problem"
        )


def unpack_files(
    files: DataFrame, years: Sequence[int] = (), block_bytes: int = BLOCK_BYTES
) -> UnpackResult:
    """Extract each file's lines and status in one pass, keeping only quotes in ``years`` if given.

    Archives aren't splittable, so each must be decompressed by a single task. The blocks are
    therefore materialized as a compressed table, which can be decoded in parallel and lets the
    status columns be read without scanning the lines.
    """
    blocks_df = store(_read_file_blocks(files, years, block_bytes), "quote-blocks")
    file_status_df = blocks_df.dropna(subset="line_count").drop("start", "lines")
    return UnpackResult(_explode_numbered_lines(blocks_df), file_status_df)


def file_lines(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Lazily return only the lines of :func:`unpack_files`, shuffling large files across tasks."""
    blocks_df = _read_file_blocks(files, (), block_bytes).select(
        "file_id", "start", "lines"
    )
    return _explode_numbered_lines(
        repartition_for_compute(blocks_df, "file_id", "start")
    )


def _read_file_blocks(
    files: DataFrame, years: Sequence[int], block_bytes: int
) -> DataFrame:
    prefixes = (
        tuple(prefix.encode() for prefix in quote_prefixes(years)) if years else None
    )
    classified_df = files.withColumn("file_kind", file_kind())
    passthrough_columns = ["file_id", "file_path", "file_kind"]
    return expand_files(
        classified_df,
        passthrough_columns,
        partial(_read_file, block_bytes, prefixes),
        _BLOCK_SCHEMA,
    )


def _explode_numbered_lines(blocks_df: DataFrame) -> DataFrame:
    lines_df = blocks_df.select(
        "file_id", "start", posexplode("lines").alias("index", "line")
    )
    line_no = (col("start") + col("index")).alias("line_no")
    return lines_df.dropna(subset="line").select("file_id", line_no, "line")


def _read_file(
    block_bytes: int, wanted: tuple[bytes, ...] | None, file: dict
) -> Iterator[dict]:
    """Yield a file's blocks, followed by a status row.

    If ``wanted`` prefixes are given, lines that match none of them are set to null.
    """
    line_count = 0
    try:
        for lines in map(_block_to_lines, _read_validated_blocks(file, block_bytes)):
            if wanted:
                lines = [line if line.startswith(wanted) else None for line in lines]
            if not wanted or any(lines):
                yield {"start": line_count + 1, "lines": lines}
            line_count += len(lines)
        yield {"line_count": line_count}
    except Unreadable as error:
        yield {"line_count": 0, "problem": str(error)}


def _iter_blocks(file: dict, block_bytes: int) -> Iterator[bytes | pa.Array]:
    with open_file(file) as stream, reading():
        if file["file_kind"] == "text":
            yield from iter_line_blocks(stream, block_bytes)
        elif file["file_kind"] == "zip":
            archive = zipfile.ZipFile(stream)
            text_members = (
                info
                for info in archive.infolist()
                if info.filename.lower().endswith(".txt")
            )
            if (member := next(text_members, None)) is None:
                raise Unreadable("The archive has no .txt member")
            yield from iter_line_blocks(archive.open(member), block_bytes)
        else:
            parquet_file = pq.ParquetFile(stream)
            if not (first_column := parquet_file.schema_arrow.names[:1]):
                raise Unreadable("The table has no columns")
            for batch in parquet_file.iter_batches(
                _PARQUET_BLOCK_ROWS, columns=first_column, use_threads=False
            ):
                yield batch.column(0).cast(pa.string()).fill_null("")


def _block_to_lines(block: bytes | pa.Array) -> list[bytes]:
    if isinstance(block, bytes):
        # bytes.splitlines splits only on CR and LF; str.splitlines also splits on 0x85 and 0x0C.
        return block.decode("latin-1").encode("utf-8").splitlines()
    return block.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def _read_validated_blocks(file: dict, block_bytes: int) -> Iterable[bytes | pa.Array]:
    """Return all of a file's blocks, or raise before emitting any if the file is corrupt.

    Corruption may only be detected at the end, so a file too large to buffer is read twice: once
    to validate it and once to emit its blocks.
    """
    blocks = _iter_blocks(file, block_bytes)
    if file["file_kind"] == "text":
        return blocks
    buffered_blocks = list(islice(blocks, _MAX_BUFFERED_BLOCKS))
    return (
        _iter_blocks(file, block_bytes) if deque(blocks, maxlen=1) else buffered_blocks
    )
