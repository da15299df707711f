"""Tests for PII masking: patterns for standard formats, a CRF tagger for others. All PII is synthetic."""

from __future__ import annotations

import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import pii
from quotemill.llm.crf import CrfModel, TokenSequences, compute_marginals
from quotemill.llm.pii_examples import generate_examples
from quotemill.llm.pii_patterns import find_pattern_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_sentence,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.fit_tagger(generate_examples(spark))


def _mask_texts(spark, tagger, texts) -> list[str | None]:
    docs = with_conflicting_columns(documents(spark, texts))
    masked_df = pii.mask_pii(docs, tagger)
    assert masked_df.columns == docs.columns
    return [row.text for row in masked_df.orderBy("doc_id").collect()]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    """Return the spans the PII patterns should match. Written for clarity rather than speed."""

    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value: str) -> bool:
        luhn_terms = (
            str(digit * (1 + n % 2))
            for n, digit in enumerate(reversed(extract_digits(value)))
        )
        return (
            14 <= len(extract_digits(value)) <= 19
            and sum(extract_digits("".join(luhn_terms))) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(database=None, deadline=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            [*"a_é@.+- (٣", "1.", "256", "0", "4242", "00000", "a@b.c", "+1"]
        )
    )
)
def test_pattern_spans_match_reference(fragments):
    text = "".join(fragments)
    assert list(find_pattern_spans(text)) == reference_spans(text)


def test_masks_pii_in_standard_and_nonstandard_formats(spark, tagger):
    cases = {
        "Écrivez à jo.81@mail7.example.com.": "Écrivez à [EMAIL].",
        "😀 from 192.0.2.17, card 4242 4242 4242 4242!": "😀 from [IP], card [CARD]!",
        "Ring +1 (202) 555-0143 or\n(202) 555-0188 now": "Ring [PHONE] or\n[PHONE] now",
        "Try 202-555-0143, or ana [at] example [dot] org today": "Try [PHONE], or [EMAIL] today",
        "Host 2001:db8:85a3:1:2:8a2e:370:7334 is up": "Host [IP] is up",
        "A typo in 4242424242424243 still counts": "A typo in [CARD] still counts",
        "Appelez «202-555-0143»…": "Appelez «[PHONE]»…",
        "one line, call (202) 555-0188 or " * 2000: "one line, call [PHONE] or " * 2000,
        "Cards 4242424242424242 4000056655665556": "Cards [CARD] [CARD]",
        "Both at once: +12025550143@example.org": "Both at once: [EMAIL]",
    }
    assert _mask_texts(spark, tagger, list(cases)) == list(cases.values())


def test_clean_and_edge_case_texts_are_unchanged(spark, tagger):
    rng = random.Random(1)
    texts = [
        generate_sentence(rng, 300, lang) for lang in list(SYLLABLES) * 20
    ] + EDGE_CASE_TEXTS * 2
    texts += [
        "On 2024-05-17 at 12:30, version 3.1.4 sold 1,200,000 copies (up 12%) for $9.99."
    ]
    texts += [
        "Licensed under CC BY 4.0.",
        "end.Start " * 300,
        "12 15 19 23 42 57 61 88 " * 20,
    ]
    texts += ["7" * 100_000, "a" * 100_000 + "@", "9" * 5000 + ".1.1.1"]
    assert _mask_texts(spark, tagger, texts) == texts


def test_tagger_precision_and_recall_on_held_out_examples(spark, tagger):
    table = generate_examples(spark, 500, seed=1).toArrow()
    labelled = enumerate(table["spans"].to_pylist())
    expected = {
        (row, s["kind"], s["start"], s["end"]) for row, spans in labelled for s in spans
    }
    predictions = pii.predict_spans(table["text"].combine_chunks(), tagger)
    actual = {(row, *span[:3]) for row, span in predictions}
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected))


def test_untrained_tagger_masks_only_pattern_matches(spark):
    untrained = pii.fit_tagger(generate_examples(spark).limit(0))
    assert _mask_texts(spark, untrained, ["a@b.example 202-555-0143"]) == [
        "[EMAIL] 202-555-0143"
    ]
    assert _mask_texts(spark, untrained, []) == []
    assert list(pii.predict_spans(pa.array(["", " "]), untrained)) == []


def test_decoding_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 5, 7])
    sequences = TokenSequences(
        [["x"], ["y"], ["x", "unknown"]], rng.integers(3, size=7), offsets
    )
    model = CrfModel(
        {"x": 0, "y": 1}, rng.normal(size=(5, 3, 3)), rng.normal(size=(3, 3))
    )
    emissions = model.scores(sequences)
    best_tags = []
    marginals = np.zeros((7, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        positions, paths = np.arange(start, end), list(
            product(range(3), repeat=end - start)
        )
        path_edges = [((0, *path), (*path, 0)) for path in paths]
        potentials = np.exp([emissions[positions, path].sum() for path in paths])
        potentials *= np.exp([model.transitions[edges].sum() for edges in path_edges])
        best_tags += paths[potentials.argmax()]
        for path, edges, probability in zip(
            paths, path_edges, potentials / potentials.sum()
        ):
            marginals[positions, path] += probability
            np.add.at(transition_counts, edges, probability)
    assert model.decode(sequences).tolist() == best_tags
    assert all(
        map(
            np.allclose,
            compute_marginals(model, sequences),
            (marginals, transition_counts),
        )
    )


def reference_viterbi(emissions: np.ndarray, transitions: np.ndarray) -> list[int]:
    """Return the highest-scoring tag path for one sequence, using token-by-token Viterbi decoding."""
    trellis = [transitions[0] + emissions[0]]
    for emission in emissions[1:]:
        trellis.append((trellis[-1][:, None] + transitions).max(axis=0) + emission)
    tags = [0]
    for path_scores in reversed(trellis):
        tags.append(int((path_scores + transitions[:, tags[-1]]).argmax()))
    return tags[:0:-1]


@pytest.mark.parametrize("persistence", [0, 8, 300])
def test_long_sequence_decoding_is_exact_for_any_self_transition_weight(persistence):
    rng = np.random.default_rng(persistence)
    offsets = np.array([0, 1, 3000, 3002, 7000])
    sequences = TokenSequences(
        [[str(n)] for n in range(50)], rng.integers(50, size=7000), offsets
    )
    weights = rng.normal(size=(5, 51, 4))
    transitions = rng.normal(size=(4, 4)) + persistence * np.eye(4)
    feature_index = {str(n): n for n in range(50)}
    model = CrfModel(
        feature_index, weights - weights.mean(axis=1, keepdims=True), transitions
    )
    emissions_by_sequence = np.split(model.scores(sequences), offsets[1:-1])
    expected = [
        tag
        for emissions in emissions_by_sequence
        for tag in reference_viterbi(emissions, transitions)
    ]
    assert np.array_equal(model.decode(sequences), expected)
