"""Exact token counting that skips BPE merges for pre-tokens known to encode as one token."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from quotemill.llm.bpe import BytePairEncoder, byte_alphabet
from quotemill.llm.texts import map_texts


def find_single_token_strings(encoder: BytePairEncoder) -> pa.BinaryArray:
    """Return the vocabulary strings that encode as a single token in isolation.

    Vocabulary membership is not sufficient, because an earlier merge may split the string
    differently. Each entry is therefore verified once by running the merges before reading text.
    """
    alphabet = byte_alphabet()
    entries = sorted(encoder.tokenizer.get_vocab(with_added_tokens=False))
    stripped = (entry.removesuffix(encoder.word_end) for entry in entries)
    strings = pa.array([bytes(alphabet[char] for char in entry) for entry in stripped])
    return strings.filter(pc.equal(encoder.merge(strings).value_lengths(), 1))


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace ``n_bytes`` (the UTF-8 length of ``text``) and ``n_tokens``.

    Counts match ``tokenizers`` without added special tokens, truncation or padding. A special
    token within a text counts as one token, and null or empty texts count as 0. Rows are processed
    independently, without a shuffle, and executors do not need access to ``tokenizer_file``.
    """
    encoder = BytePairEncoder(tokenizer_file)
    single_tokens = find_single_token_strings(encoder)

    def count_batch(texts: pa.Array) -> pa.Array:
        pre_tokens = encoder.pre_tokenize(texts)
        needs_merge = ~pc.is_in(
            pre_tokens.plain.cast(pa.binary()), single_tokens
        ).to_numpy(zero_copy_only=False)
        counts = np.ones(len(pre_tokens.plain), np.int64)
        counts[needs_merge] = encoder.merge(
            pre_tokens.plain.filter(needs_merge)
        ).value_lengths()
        counts = np.append(
            counts, encoder.encode_directly(pre_tokens.unusual).value_lengths()
        )
        return pa.array(pre_tokens.chunks.total(counts[pre_tokens.parts].sum(axis=1)))

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": map_texts(count_batch, "long")}
    )
