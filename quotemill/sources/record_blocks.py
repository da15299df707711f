"""Split delimited files into blocks of complete records that can be parsed in parallel."""

from __future__ import annotations

import re
from codecs import BOM_UTF8, IncrementalDecoder, getincrementaldecoder
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.sources.dialects import HEAD_BYTES, detect_dialect
from quotemill.sources.landing import (
    BLOCK_BYTES,
    Unreadable,
    expand_files,
    iter_line_blocks,
    open_file,
    reading,
)

BLOCK_SCHEMA = (
    "problem string, block_no int, encoding string, delimiter string, body binary"
)
QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'

_UNCLOSED_QUOTE_MESSAGE = "A quoted field is not closed where it ends"

Opener = Callable[[], BinaryIO]


def record_blocks(
    open_stream: Opener, block_bytes: int, delimiter: str | None
) -> Iterator[dict]:
    """Split a file into one or more blocks, never inside a quoted field or before the header.

    The dialect is detected up front and attached to every block, so each can be parsed
    independently. If the file is corrupt or has malformed quoting, the last row reports the error
    in ``problem``.
    """
    block_no = 0
    try:
        with reading(), open_stream() as stream:
            head = stream.read(HEAD_BYTES)
            encoding, detected_delimiter, _ = detect_dialect(head)
            dialect = {
                "encoding": encoding,
                "delimiter": delimiter or detected_delimiter,
            }
            split_records = partial(
                _split_at_record_boundaries,
                block_bytes=block_bytes,
                delimiter=delimiter or detected_delimiter,
            )
            buffer, quoting_validated = bytearray(), False
            for complete_part, remainder in split_records(stream, head):
                if complete_part:
                    if body := bytes(buffer + complete_part).lstrip(b"\r\n"):
                        yield dialect | {"block_no": block_no, "body": body}
                        block_no += 1
                    buffer.clear()
                elif buffer and not quoting_validated:
                    # Before buffering a field longer than a block, check that its quote is closed.
                    with open_stream() as validation_stream:
                        deque(
                            split_records(
                                validation_stream, validation_stream.read(HEAD_BYTES)
                            ),
                            maxlen=0,
                        )
                    quoting_validated = True
                buffer += remainder
            if not block_no:
                yield dialect | {"block_no": 0, "body": b""}
    except Unreadable as error:
        yield {"block_no": block_no, "problem": str(error)}


def _split_at_record_boundaries(
    stream: BinaryIO, head: bytes, block_bytes: int, delimiter: str
) -> Iterator[tuple[bytes, bytes]]:
    """Split each block of lines after its last complete record, raising on malformed quoting.

    The only state carried between blocks is whether the previous one ended inside a quoted field.
    """
    field_char_pattern = rf"[^{re.escape(delimiter)}\r\n]"
    record_pattern = rf'(?:[^"\r\n]++|(?<={field_char_pattern})"|{QUOTED_FIELD_PATTERN}(?!{field_char_pattern}))*+'
    block_pattern = re.compile(
        rf"(?:{record_pattern}(?:[\r\n]|\Z))*+({record_pattern}{QUOTED_FIELD_PATTERN[:-1]})?".encode()
    )
    open_quote = b""
    for block in iter_line_blocks(stream, block_bytes, head.removeprefix(BOM_UTF8)):
        boundary = 0 if open_quote else len(block)
        if b'"' in block:
            if not (match := block_pattern.fullmatch(open_quote + block)):
                raise Unreadable(_UNCLOSED_QUOTE_MESSAGE)
            boundary = max(len(block) - len(match[1] or b""), 0)
        yield block[:boundary], block[boundary:]
        open_quote = b'"' if boundary < len(block) else b""
    if open_quote:
        raise Unreadable(_UNCLOSED_QUOTE_MESSAGE)


def file_blocks(
    files: DataFrame,
    encoding: str | None = None,
    delimiter: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Split each file into record blocks, transcoding to UTF-8 if ``encoding`` is given."""
    if delimiter is not None and not re.fullmatch(
        r"[\x00-\x7f](?<![\"\r\n0-9A-Za-z])", delimiter
    ):
        raise ValueError(
            f"A delimiter is one ASCII punctuation or control sign, not {delimiter!r}"
        )
    try:
        decoder_factory = encoding and getincrementaldecoder(encoding)
    except LookupError as error:
        raise ValueError(f"Unknown encoding: {encoding!r}") from error

    def split_file(file: dict) -> Iterator[dict]:
        def open_stream() -> BinaryIO:
            return (
                _transcode_to_utf_8(open_file(file), decoder_factory())
                if decoder_factory
                else open_file(file)
            )

        return record_blocks(open_stream, block_bytes, delimiter)

    return expand_files(files, ["file_id", "file_path"], split_file, BLOCK_SCHEMA)


def _transcode_to_utf_8(stream: BinaryIO, decoder: IncrementalDecoder) -> BinaryIO:
    def to_utf_8(chunk: bytes) -> bytes:
        return decoder.decode(chunk, final=not len(chunk)).encode("utf-8")

    return pa.TransformInputStream(pa.input_stream(stream), to_utf_8)
