"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

Regexes match the standard formats. A conditional random field (CRF) over token shapes adds those
that no regex covers, such as national phone numbers, mistyped cards and obfuscated addresses.
It assigns every token of every line a BIO tag: beginning of, inside or outside a span of some kind.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from quotemill.llm.crf import CrfModel, TokenSequences, fit_crf
from quotemill.llm.pii_patterns import PREFILTER_PATTERN, PII_KINDS, find_pattern_spans
from quotemill.llm.texts import (
    SLICE_BYTES,
    from_bytes,
    map_texts,
    to_bytes,
    sanitized_text,
)

# A linear-chain CRF can't limit span length, so it may tag a whole table row as one number. No real
# value has more characters than this.
_MAX_SPAN_LENGTHS = {"email": 254, "ip": 45, "card": 37, "phone": 30}


class Span(NamedTuple):
    """A PII match covering the half-open code point range ``[start, end)``."""

    kind: str
    start: int
    end: int
    by_pattern: bool


class _Tokens(NamedTuple):
    """A batch's tokens, one sequence per line, with byte offsets into the concatenated texts."""

    chains: TokenSequences
    starts: np.ndarray
    ends: np.ndarray


def fit_tagger(
    examples: DataFrame,
    max_examples: int = 5_000,
    iterations: int = 60,
    penalty: float = 0.05,
) -> CrfModel:
    """Train the CRF tagger on at most ``max_examples`` short labelled texts.

    ``examples`` needs ``text`` and ``spans`` (kind, start, end). Null texts and null spans are
    treated as empty. With no examples, the tagger predicts no spans.
    """
    shuffled = examples.select(sanitized_text(), "spans").orderBy(
        xxhash64("text"), "text", "spans"
    )
    table = shuffled.limit(max_examples).toArrow()
    data, offsets = to_bytes(table["text"].combine_chunks())
    tokens = _tokenize(data, offsets)
    code_points = _CodePointIndexer(data)
    starts = code_points.before(tokens.starts)
    ends = code_points.before(tokens.ends)
    tags = np.zeros(len(starts), np.int64)
    for text_start, spans in zip(
        code_points.before(offsets), table["spans"].to_pylist()
    ):
        for span in spans or ():
            first_token = ends.searchsorted(text_start + span["start"], "right")
            span_tags = tags[
                first_token : starts.searchsorted(text_start + span["end"])
            ]
            span_tags[:] = 2 * PII_KINDS.index(span["kind"]) + 2
            span_tags[:1] -= 1
    prev_tag, next_tag = np.indices((2 * len(PII_KINDS) + 1,) * 2)
    allowed_transitions = (
        (next_tag == 0)
        | (next_tag % 2 == 1)
        | (prev_tag == next_tag)
        | (prev_tag == next_tag - 1)
    )
    return fit_crf(tokens.chains, tags, allowed_transitions, iterations, penalty)


def detect_pii(docs: DataFrame, tagger: CrfModel) -> DataFrame:
    """Add or replace ``spans`` and ``masked``, the ``text`` with placeholders such as ``[EMAIL]``.

    Spans are sorted by start, then kind. They include every regex match, plus any tagger span not
    contained in one. Overlapping spans share a single placeholder. A null or empty text has no
    spans and is left unchanged. Rows are processed independently, without a shuffle.
    """
    span_type = pa.struct(
        zip(Span._fields, [pa.string(), pa.int64(), pa.int64(), pa.bool_()])
    )
    result_type = pa.struct({"spans": pa.list_(span_type), "masked": pa.string()})

    def detect_batch(texts: pa.Array) -> pa.Array:
        results = [([], None)] * len(texts)
        for row, spans in _find_spans(texts, tagger).items():
            results[row] = spans, _mask_spans(texts[row].as_py(), spans)
        return pa.array(results, result_type)

    result = map_texts(detect_batch, from_arrow_type(result_type), SLICE_BYTES // 2)
    masked = coalesce(result["masked"], "text")
    return docs.withColumns({"spans": result["spans"], "masked": masked})


def mask_pii(docs: DataFrame, tagger: CrfModel) -> DataFrame:
    """Mask the PII in ``text``, leaving all other columns unchanged."""
    detected = detect_pii(docs.select("text", struct("*").alias("document")), tagger)
    document = col("document").withField("text", col("masked"))
    return detected.select(document.alias("document")).select("document.*")


def _find_spans(texts: pa.Array, tagger: CrfModel) -> dict[int, list[Span]]:
    spans_by_row = defaultdict(list)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).to_pylist():
        for match in find_pattern_spans(texts[row].as_py()):
            spans_by_row[row].append(Span(*match, by_pattern=True))
    for row, span in predict_spans(texts, tagger):
        spans_by_row[row].append(span)
    return {
        row: sorted(
            _deduplicate_spans(spans),
            key=lambda s: (s.start, PII_KINDS.index(s.kind), s.end),
        )
        for row, spans in spans_by_row.items()
    }


def _deduplicate_spans(spans: list[Span]) -> Iterator[Span]:
    max_pattern_end = 0
    for span in sorted(spans, key=lambda span: (span.start, not span.by_pattern)):
        if span.by_pattern:
            max_pattern_end = max(max_pattern_end, span.end)
        if span.by_pattern or span.end > max_pattern_end:
            yield span


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def predict_spans(texts: pa.Array, tagger: CrfModel) -> Iterator[tuple[int, Span]]:
    """Yield ``(row index, span)`` for each span the tagger predicts, without applying the regexes."""
    data, offsets = to_bytes(texts)
    tokens = _tokenize(data, offsets)
    code_points = _CodePointIndexer(data)
    tags = tagger.decode(tokens.chains)
    next_is_inside = np.append((tags[1:] > 0) & (tags[1:] % 2 == 0), False)
    first_tokens = np.flatnonzero(tags % 2)
    last_tokens = np.flatnonzero((tags > 0) & ~next_is_inside)
    rows = offsets.searchsorted(tokens.starts[first_tokens], "right") - 1
    text_starts = code_points.before(offsets[rows])
    starts = code_points.before(tokens.starts[first_tokens]) - text_starts
    ends = code_points.before(tokens.ends[last_tokens]) - text_starts
    for row, tag, start, end in np.column_stack(
        [rows, tags[first_tokens], starts, ends]
    ).tolist():
        if end - start <= _MAX_SPAN_LENGTHS[kind := PII_KINDS[tag // 2]]:
            yield row, Span(kind, start, end, by_pattern=False)


class _CodePointIndexer:
    """Converts UTF-8 byte offsets to code point offsets."""

    def __init__(self, data: np.ndarray) -> None:
        self._continuations = np.flatnonzero(data >> 6 == 0b10)

    def before(self, byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - self._continuations.searchsorted(byte_offsets)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Map each byte to its class: ``a`` (letter), ``9`` (digit), space, or the punctuation itself."""
    class_lookup = np.arange(256, dtype=np.uint8)
    class_lookup[:0x21], class_lookup[0x80:] = ord(" "), ord("a")
    class_lookup[list(string.ascii_letters.encode())] = ord("a")
    class_lookup[list(string.digits.encode())] = ord("9")
    byte_classes = class_lookup[data]
    # Treat Unicode punctuation and spaces (U+0080 to U+00BF, U+2000 to U+203F) as quotes.
    two_byte_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero(data == 0xE2)
    byte_classes[two_byte_starts[:, None] + range(2)] = ord('"')
    byte_classes[
        three_byte_starts[data[three_byte_starts + 1] == 0x80, None] + range(3)
    ] = ord('"')
    for start in np.flatnonzero((data == ord("(")) | (data == ord("["))):
        if data[start : start + 4].tobytes().lower() in (b"(at)", b"[at]"):
            byte_classes[start : start + 4] = ord("@")
    return byte_classes


def _tokenize(data: np.ndarray, offsets: np.ndarray) -> _Tokens:
    """Split on whitespace. Tokens with the same shape (preserving a leading 0) share a type id."""
    byte_classes = _classify_bytes(data)
    is_non_space = byte_classes != ord(" ")
    follows_boundary = np.append(True, ~is_non_space)
    follows_boundary[offsets] = True
    starts = np.flatnonzero(is_non_space & follows_boundary[:-1])
    byte_classes[starts[data[starts] == ord("0")]] = ord("0")
    encoded = pc.dictionary_encode(
        from_bytes(byte_classes, np.append(starts, len(data)))
    )
    type_ids = encoded.indices.to_numpy()
    shapes = [s.rstrip() for s in encoded.dictionary.to_pylist()]

    core_bounds = np.array([_core_bounds(shape) for shape in shapes], np.int64).reshape(
        -1, 2
    )
    features = [
        _token_features(shape, *bounds)
        for shape, bounds in zip(shapes, core_bounds.tolist())
    ]
    line_offsets = np.unique(
        starts.searchsorted(np.append(offsets, np.flatnonzero(data == ord("\n"))))
    )
    return _Tokens(
        TokenSequences(features, type_ids, line_offsets),
        *(starts + bound[type_ids] for bound in core_bounds.T),
    )


def _core_bounds(shape: str) -> tuple[int, int]:
    """Return token bounds without outer punctuation, keeping a leading "+" or paired brackets."""
    match = re.search(r"(?:\+|\((?=[a9]+\))|\[(?=a+\]))?[a09](?:.*[a9])?", shape)
    if not match:
        return 0, len(shape)
    return match.start(), match.end() + bool(re.fullmatch(r"[(\[][a9]+", match[0]))


def _token_features(shape: str, start: int, end: int) -> list[str]:
    core = re.sub(
        "a+", "a", re.sub("9{20,}", "9" * 20, shape[start:end].replace("0", "9"))
    )
    short_shape = re.sub("9+", "9", core)
    return [
        f"shape {core}",
        f"outline {short_shape}",
        f"marks {re.sub('[a9]', '', short_shape)}",
        f"digits {min(core.count('9'), 20)}",
        f"longest number {max(map(len, re.findall('9*', core)))}",
        f"bracketed {shape[start:end]}" if core in ("(a)", "[a]") else "bare",
        f"zero leads {core}" if shape.startswith("0") else "no zero leads",
        "marks after" if end < len(shape) else "nothing after",
        *(
            f"over {threshold} digits"
            for threshold in (6, 9, 12)
            if core.count("9") > threshold
        ),
        *(f"has {char}" for char in "a@.:" if char in core),
    ]
