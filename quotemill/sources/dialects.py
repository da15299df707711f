"""Detect the encoding and delimiter of delimited files from their first bytes."""

from __future__ import annotations

import re
from codecs import BOM_UTF8, utf_8_decode
from functools import reduce
from operator import or_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    is_valid_utf8,
    length,
    lit,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from quotemill.functions.text import LATIN_1, UTF_8

# Sample sizes for encoding and delimiter detection, and candidate delimiters in priority order.
SAMPLE_BYTES = 8192
SAMPLE_CHARACTERS = 2000
DELIMITERS = (",", ";", "\t", "|")
# Read one extra byte to detect whether the file is longer than the sample.
HEAD_BYTES = SAMPLE_BYTES + 1

# Any valid but truncated UTF-8 sequence can be completed by one of these suffixes.
_UTF_8_CONTINUATIONS = (
    b"\x80",
    b"\x80\x80",
    b"\xbf\xbf",
    b"\x80\x80\x80",
    b"\xbf\xbf\xbf",
)


def is_utf_8(content: Column) -> Column:
    """Check whether the bytes are valid UTF-8."""
    return is_valid_utf8(content.cast("string"))


def has_bom(content: Column) -> Column:
    """Check whether the bytes start with the UTF-8 byte-order mark."""
    return substring(content, 1, len(BOM_UTF8)) == lit(BOM_UTF8)


def guess_encoding(content: Column) -> Column:
    """Detect UTF-8, allowing a character split at the sample boundary, or fall back to Latin-1."""
    sample = substring(content, 1, SAMPLE_BYTES)
    padded_checks = [
        is_utf_8(concat(sample, lit(suffix))) for suffix in _UTF_8_CONTINUATIONS
    ]
    is_valid = is_utf_8(sample) | (
        (length(content) > SAMPLE_BYTES) & reduce(or_, padded_checks)
    )
    return when(is_valid, UTF_8).when(content.isNotNull(), LATIN_1)


def profile_encodings(files: DataFrame) -> DataFrame:
    """Return each file's detected encoding and whether the entire file decodes with it."""
    content = col("content")
    return files.withColumn("encoding", guess_encoding(content)).select(
        "file_id",
        "encoding",
        has_bom(content).alias("has_bom"),
        ((col("encoding") == LATIN_1) | is_utf_8(content)).alias("decodes_fully"),
    )


class Dialect(NamedTuple):
    """A file's encoding and delimiter, and the rule (``basis``) that selected the delimiter."""

    encoding: str
    delimiter: str
    basis: str


def detect_dialect(head: bytes) -> Dialect:
    """Detect a file's dialect from its first ``HEAD_BYTES``, for use in the task that splits it.

    A delimiter is 'consistent' if it occurs outside quotes in the first record and at least 90% of
    sampled records have the same count. Otherwise use the first one 'present', then the 'default'.
    """
    sample = head[:SAMPLE_BYTES].removeprefix(BOM_UTF8)
    try:
        encoding, (text, _) = UTF_8, utf_8_decode(
            sample, "strict", len(head) <= SAMPLE_BYTES
        )
    except UnicodeDecodeError:
        encoding, text = LATIN_1, sample.decode(LATIN_1)
    # Collapse each quoted span to one quote so embedded delimiters and line breaks are ignored.
    lines = re.split("[\r\n]", re.sub(r'"[^"]*"?', '"', text[:SAMPLE_CHARACTERS]))
    records = list(filter(None, lines[:-1] if len(text) > SAMPLE_CHARACTERS else lines))
    for delimiter in DELIMITERS:
        counts = [record.count(delimiter) for record in records]
        if any(counts[:1]) and counts.count(counts[0]) * 10 >= len(counts) * 9:
            return Dialect(encoding, delimiter, "consistent")
    fallbacks = (Dialect(encoding, sep, "present") for sep in DELIMITERS if sep in text)
    return next(fallbacks, Dialect(encoding, DELIMITERS[0], "default"))


def with_dialect(files: DataFrame) -> DataFrame:
    """Add each file's :class:`Dialect` fields as columns, or nulls if its content is null.

    Only the first ``HEAD_BYTES`` of each file are sent to the Python worker.
    """
    dialect_type = pa.struct(dict.fromkeys(Dialect._fields, pa.string()))

    def detect_batch(heads: pa.Array) -> pa.Array:
        return pa.array(
            [None if h is None else detect_dialect(h) for h in heads.to_pylist()],
            dialect_type,
        )

    dialect = arrow_udf(detect_batch, from_arrow_type(dialect_type))(
        substring("content", 1, HEAD_BYTES)
    )
    return files.withColumns({name: dialect[name] for name in Dialect._fields})
