"""Extract ZIP archives into DataFrames of their members.

Member names are never used as output paths, which prevents path traversal. Unsafe names are still
rejected. Nested archives are not extracted.
"""

from __future__ import annotations

import hashlib
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import partial

from pyspark.sql import DataFrame

from quotemill.sources.landing import (
    BLOCK_BYTES,
    Unreadable,
    expand_files,
    open_file,
    reading,
)
from quotemill.sources.record_blocks import BLOCK_SCHEMA, Opener, record_blocks

TABLE_SUFFIXES = (".csv", ".txt")

_ARCHIVE_COLUMNS = ["archive_id", "file_path"]
_MEMBER_SCHEMA = "member_no int, member_path string, status string"


def member_chunks(archives: DataFrame, chunk_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Extract the members of all archives as byte chunks numbered from 0.

    ``status`` is 'extracted', 'unsafe' or 'damaged', and ``problem`` holds any error message. An
    archive that can't be opened has a single row with ``member_no`` 0 and the status 'unreadable'.
    """

    def read_chunks(open_member: Opener) -> Iterator[dict]:
        # Read the whole member first to verify its checksum, so a corrupt one emits no content.
        try:
            with reading(), open_member() as stream:
                digest = hashlib.file_digest(stream, "sha256").hexdigest()
                metadata = {
                    "status": "extracted",
                    "size_bytes": stream.tell(),
                    "sha256": digest,
                }
        except Unreadable as exc:
            yield {"status": "damaged", "problem": str(exc)}
            return
        with open_member() as stream:
            for chunk_no in range(math.ceil(metadata["size_bytes"] / chunk_bytes) or 1):
                yield metadata | {
                    "chunk_no": chunk_no,
                    "content": stream.read(chunk_bytes),
                }

    chunk_schema = (
        "size_bytes long, sha256 string, problem string, chunk_no int, content binary"
    )
    schema = f"{_MEMBER_SCHEMA}, {chunk_schema}"
    members = expand_files(
        archives, _ARCHIVE_COLUMNS, partial(_read_members, ("",), read_chunks), schema
    )
    return members.fillna({"chunk_no": 0})


def member_blocks(archives: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Extract the delimited members of all archives as record-aligned blocks.

    Members are decompressed once, so a corrupt one may emit some blocks before its ``problem`` row.
    An archive with the status 'unreadable' or 'no_tables' has a single row with ``member_no`` 0.
    """
    read_blocks = partial(record_blocks, block_bytes=block_bytes, delimiter=None)

    def read_tables(archive: dict) -> Iterator[dict]:
        rows = _read_members(TABLE_SUFFIXES, read_blocks, archive)
        error = f"The archive has no {' or '.join(TABLE_SUFFIXES)} member"
        yield next(rows, {"member_no": 0, "status": "no_tables", "problem": error})
        yield from rows

    return expand_files(
        archives, _ARCHIVE_COLUMNS, read_tables, f"{_MEMBER_SCHEMA}, {BLOCK_SCHEMA}"
    )


def _read_members(
    suffixes: tuple[str, ...], cut: Callable[[Opener], Iterable[dict]], file: dict
) -> Iterator[dict]:
    try:
        with reading():
            archive = zipfile.ZipFile(open_file(file))
    except Unreadable as exc:
        yield {"member_no": 0, "status": "unreadable", "problem": str(exc)}
        return
    for member_no, info in enumerate(archive.infolist(), 1):
        name = info.filename
        if name.endswith("/") or not name.lower().endswith(suffixes):
            continue
        if name.startswith("/") or ".." in name.split("/"):
            rows = [
                {
                    "status": "unsafe",
                    "problem": "The name leads out of the archive's folder",
                }
            ]
        else:
            rows = cut(partial(archive.open, info))
        yield from ({"member_no": member_no, "member_path": name} | row for row in rows)
