"""Tests that token IDs and counts exactly match the ``tokenizers`` library."""

from __future__ import annotations

import json
import re

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from quotemill.llm.bpe import (
    PLAIN_LETTERS,
    BytePairEncoder,
    byte_alphabet,
    tokenizer_path,
)
from quotemill.llm.token_counts import count_tokens, find_single_token_strings
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

FRAGMENTS = [*"ab AÉßİΣ\n\t\r\x0b\x1c\x85\xa0 　̸́'<>=|.!1²東😀\0", " ", " ", "\n"]
FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "'s", "'ll", " the", "aaaa", "a" * 70]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def path(request) -> str:
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def encoder(path) -> BytePairEncoder:
    return BytePairEncoder(path)


@settings(database=None, deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
@example(texts=["\n\n", "a", "b  ", "", "c"])
def test_token_ids_match_reference_tokenizer(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_plain_letter_encoding_matches_reference_tokenizer(encoder):
    letters = re.findall(f"[{PLAIN_LETTERS}]", "".join(map(chr, range(0xD800))))
    texts = pa.array([f"{letter} A{letter}{letter}b,\n{letter}." for letter in letters])
    assert encoder.encode(texts) == encoder.encode_directly(texts)


def test_counts_tokens_in_edge_case_and_duplicate_texts(spark, path, encoder):
    texts = [*EDGE_CASE_TEXTS, "The cat's  hat<|endoftext|> unmergeablish", "x"]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, texts)), path
    ).orderBy("doc_id")
    encoded = encoder.encode_directly(pa.array([text or "" for text in texts]))
    expected = [
        (len((text or "").encode()), len(token_ids))
        for text, token_ids in zip(texts, encoded)
    ]
    assert [(row.n_bytes, row.n_tokens) for row in counts_df.collect()] == expected
    assert count_tokens(documents(spark, []), path).collect() == []


def _write_tiny_tokenizer(tmp_path, **overrides) -> str:
    merges = [("b", "c"), ("a", "b"), ("ab", "c")]
    vocab = [*byte_alphabet(), *map("".join, merges)]
    tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(vocab)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    (tmp_path / "tiny.json").write_text(
        json.dumps(json.loads(tokenizer.to_str()) | overrides)
    )
    return str(tmp_path / "tiny.json")


def test_single_token_fast_path_excludes_tokens_unreachable_by_merges(spark, tmp_path):
    path = _write_tiny_tokenizer(tmp_path)
    single_token_strings = find_single_token_strings(BytePairEncoder(path)).to_pylist()
    assert b"ab" in single_token_strings and b"abc" not in single_token_strings
    assert count_tokens(documents(spark, ["abc"]), path).first().n_tokens == 2


def test_rejects_unsupported_tokenizer(tmp_path):
    with pytest.raises(ValueError, match="isn't supported"):
        BytePairEncoder(_write_tiny_tokenizer(tmp_path, normalizer={"type": "NFD"}))
