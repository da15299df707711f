"""Vectorized byte-pair encoding that produces exactly the same token IDs as ``tokenizers``.

Texts are split into roughly word-sized *chunks* at boundaries no token can span, and each distinct
chunk in a batch is encoded once. *Plain* chunks (letters, then optional punctuation) have
unambiguous pre-tokens and are merged with array operations. The rest fall back to ``tokenizers``.
"""

from __future__ import annotations

import json
import os
import re
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quotemill.llm.texts import WordBatch, from_bytes, lengths_to_offsets, to_bytes

# Latin, Greek, Cyrillic, kana, Han and Hangul letters that are unchanged by Unicode normalization
# and lowercase to a single character.
PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ſΑ-ΡΣ-ώЀ-џぁ-んァ-ヶ一-龥가-힣"
# ASCII punctuation, excluding the apostrophe (used in contractions) and "<" (starts special tokens).
_PUNCTUATION = '!"#$%&()*+,-./:;=>?@[\\]^_`{|}~'
_PLAIN_CHUNK_PATTERN = f"^[ \n]?[{PLAIN_LETTERS}]+[{re.escape(_PUNCTUATION)}]*$"
_MAX_PLAIN_CHUNK_LENGTH = 64
# Leading bytes of whitespace and control characters (ASCII or not), and of special tokens.
_UNSAFE_START_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3, ord("<")]
_PROBE_TEXT = (
    "Öre, it's  42\n\nnot  ΣΟΦΌΣ?!\nUnmergeablé (O\u0308l)... <b>x</b> 東京. 한글 Maß"
)


def tokenizer_path(name: str) -> str:
    """Return the path of file ``name`` under the directory set in ``$TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to the byte it represents."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(non_printable)
    }


class PreTokens(NamedTuple):
    """A batch of texts, deduplicated into the distinct strings to encode."""

    chunks: WordBatch
    plain: pa.Array
    """The distinct pre-tokens of the plain chunks."""
    unusual: pa.Array
    """The remaining chunks, which fall back to ``tokenizers``."""
    parts: np.ndarray
    """Three indices per distinct chunk, into the concatenation of ``plain`` and ``unusual``."""


class BytePairEncoder:
    """A byte-level BPE model loaded from a ``tokenizers`` JSON file.

    The model must either preserve case and spaces, or lowercase, drop whitespace and use an
    end-of-word suffix. Any other model raises ``ValueError``.
    """

    def __init__(self, path: str) -> None:
        tokenizer_json = Path(path).read_text("utf-8")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        try:
            self._load(json.loads(tokenizer_json)["model"])
        except KeyError as error:
            raise ValueError(f"Not a byte-level BPE model: {path}") from error
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        has_only_tags = all(
            re.fullmatch(r"<\S+>", t.content) and not (t.lstrip or t.rstrip)
            for t in added_tokens
        )
        probe = pa.array([_PROBE_TEXT])
        if not has_only_tags or self.encode(probe) != self.encode_directly(probe):
            raise ValueError(
                f"This tokenizer splits texts in a way that isn't supported: {path}"
            )

    def _load(self, model: dict) -> None:
        vocab, self.word_end = model["vocab"], model["end_of_word_suffix"] or ""
        alphabet = byte_alphabet()
        chars = sorted(alphabet, key=alphabet.get)
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._byte_ids = np.array([vocab[char] for char in chars], np.int32)
        self._last_byte_ids = np.array(
            [vocab[char + self.word_end] for char in chars], np.int32
        )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges]
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text, without adding special tokens."""
        pre_tokens = self.pre_tokenize(texts)
        ids = pa.concat_arrays(
            [self.merge(pre_tokens.plain), self.encode_directly(pre_tokens.unusual)]
        )
        ids_by_part = ids.take(pre_tokens.parts.ravel())
        ids_by_chunk = pa.ListArray.from_arrays(
            ids_by_part.offsets[::3], ids_by_part.values
        )
        ordered_ids = ids_by_chunk.take(pre_tokens.chunks.codes)
        text_offsets = ordered_ids.offsets.take(pre_tokens.chunks.offsets)
        return pa.ListArray.from_arrays(text_offsets, ordered_ids.values)

    def encode_directly(self, texts: pa.Array) -> pa.ListArray:
        """Return the same token IDs as ``encode``, using only ``tokenizers``."""
        encoded = (
            self.tokenizer.encode(t, add_special_tokens=False)
            for t in texts.to_pylist()
        )
        return pa.array([encoding.ids for encoding in encoded], pa.list_(pa.int32()))

    def pre_tokenize(self, texts: pa.Array) -> PreTokens:
        """Split texts into chunks, and plain chunks into newline, word and punctuation parts."""
        chunks = _split_chunks(texts)
        is_short = pc.less_equal(
            pc.binary_length(chunks.distinct), _MAX_PLAIN_CHUNK_LENGTH
        )
        is_plain = pc.and_(
            is_short, pc.match_substring_regex(chunks.distinct, _PLAIN_CHUNK_PATTERN)
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        plain_chunks = pc.if_else(is_plain, chunks.distinct, "")
        if self.word_end:
            plain_chunks = pc.utf8_lower(pc.ascii_ltrim_whitespace(plain_chunks))
        data, offsets = to_bytes(plain_chunks)
        has_newline = pc.starts_with(plain_chunks, "\n").to_numpy(zero_copy_only=False)
        punct_starts = pc.binary_length(
            pc.ascii_rtrim(plain_chunks, _PUNCTUATION)
        ).to_numpy()
        part_offsets = np.column_stack(
            [offsets[:-1], offsets[:-1] + has_newline, offsets[:-1] + punct_starts]
        )
        dict_encoded = pc.dictionary_encode(
            from_bytes(data, np.append(part_offsets, offsets[-1]))
        )
        parts = dict_encoded.indices.to_numpy().reshape(-1, 3).copy()
        parts[~is_plain, 1] = len(dict_encoded.dictionary) + np.arange(
            np.count_nonzero(~is_plain)
        )
        return PreTokens(
            chunks, dict_encoded.dictionary, chunks.distinct.filter(~is_plain), parts
        )

    def merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Apply the BPE merges and return the token IDs of each pre-token.

        Pre-tokens of the same length form a matrix. Each row merges its lowest-ranked pair and
        moves to the matrix with one fewer column, or is finished if it has no mergeable pair.
        """
        data, offsets = to_bytes(pre_tokens)
        lengths = np.diff(offsets)
        symbols = self._byte_ids[data]
        last_bytes = offsets[1:][lengths > 0] - 1
        symbols[last_bytes] = self._last_byte_ids[data[last_bytes]]
        initial_ranks = self._ranks(symbols, np.roll(symbols, -1))
        initial_ranks[last_bytes] = no_merge_rank = len(self._pairs)

        max_length = lengths.max(initial=0)
        result = np.full(len(data), -1, np.int32)
        counts = np.zeros(len(lengths), np.int64)
        active_idx, ids = np.empty(0, np.int64), np.empty((0, max_length), np.int32)
        ranks = ids.copy()
        for length in range(max_length, 0, -1):
            columns = np.arange(length)
            new_idx = np.flatnonzero(lengths == length)
            active_idx = np.concatenate([active_idx, new_idx])
            ids = np.concatenate([ids, symbols[offsets[new_idx, None] + columns]])
            ranks = np.concatenate(
                [ranks, initial_ranks[offsets[new_idx, None] + columns]]
            )
            merge_cols = ranks.argmin(axis=1)
            cells = np.arange(len(active_idx)) * length + merge_cols
            done = ranks.take(cells) == no_merge_rank
            (
                result[offsets[active_idx[done], None] + columns],
                counts[active_idx[done]],
            ) = (ids[done], length)

            active_idx, merge_cols, cells = (
                active_idx[~done],
                merge_cols[~done],
                cells[~done],
            )
            ids, ranks = ids.ravel(), ranks.ravel()
            ids[cells], ranks[cells] = self._merged_ids[ranks[cells]], no_merge_rank
            cells_with_prev = cells[merge_cols > 0]
            cells_with_next = cells[merge_cols < length - 2]
            ranks[cells_with_prev - 1] = self._ranks(
                ids[cells_with_prev - 1], ids[cells_with_prev]
            )
            ranks[cells_with_next] = self._ranks(
                ids[cells_with_next], ids[cells_with_next + 2]
            )
            keep_mask = np.repeat(~done, length)
            keep_mask[cells + 1] = False
            ids, ranks = (
                flat[keep_mask].reshape(len(active_idx), length - 1)
                for flat in (ids, ranks)
            )
        return pa.ListArray.from_arrays(lengths_to_offsets(counts), result[result >= 0])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.int32
        )
        return np.where(ranks < 0, len(self._pairs), ranks)


def _split_chunks(texts: pa.Array) -> WordBatch:
    """Split before each space or newline followed by a visible character in the same text."""
    data, offsets = to_bytes(texts)
    is_safe_start = np.ones(256, bool)
    is_safe_start[_UNSAFE_START_BYTES] = False
    whitespace_idx = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[whitespace_idx] = is_safe_start[data[whitespace_idx + 1]]
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    dict_encoded = pc.dictionary_encode(from_bytes(data, boundaries))
    return WordBatch(
        dict_encoded.dictionary,
        dict_encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )
