"""Tests that the quality classifier separates prose from low-quality text on held-out data."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm.additive_model import fit_additive_model
from quotemill.llm.quality import (
    FEATURES,
    fit_quality_model,
    score_quality,
    text_features,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_sentence,
    with_conflicting_columns,
    generate_words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def _generate_text(rng: random.Random, is_high_quality: bool) -> str:
    count = rng.randint(20, 200)
    junk = [
        " ".join(generate_words(rng, 1) * count),
        "### ".join(generate_words(rng, count)),
    ]
    return (
        generate_sentence(rng, count)
        if is_high_quality
        else rng.choice([*junk, generate_sentence(rng, count).upper()])
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs = documents(
        spark, [*(_generate_text(rng, n % 3 > 0) for n in range(300)), *EDGE_CASE_TEXTS]
    )
    labels = [(n, int(n % 3 > 0)) for n in range(300)] + [
        (300, 0),
        (301, None),
        (None, 1),
        (1, 1),
    ]
    return fit_quality_model(
        with_conflicting_columns(docs.union(docs.limit(5))),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def test_classifies_held_out_texts(spark, model):
    rng = random.Random(2)
    scored_df = score_quality(
        documents(spark, [_generate_text(rng, n % 2) for n in range(200)]), model
    )
    assert all((row.score >= 0.7) == row.doc_id % 2 for row in scored_df.collect())


def test_scores_edge_case_and_duplicate_texts(spark, model):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS * 2))
    scores = [
        row.score for row in score_quality(docs, model).orderBy("doc_id").collect()
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]
    assert scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]


def test_untrained_model_returns_neutral_score(spark):
    untrained = fit_quality_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_quality(documents(spark, ["a"]), untrained).first().score == 0.5
    assert score_quality(documents(spark, []), untrained).collect() == []


def test_text_features_match_hand_computed_values():
    features = text_features(pa.array(["", "AB ab ab ab 1.\nx\nx"]))
    actual = dict(zip(FEATURES, features[1]))
    expected = {"capitals": 2 / 18, "word_count": 7, "distinct_words": 4 / 7}
    expected |= {"doubled_words": 3 / 7, "commonest_word": 3 / 7}
    expected |= {"repeated_word_pairs": 1 / 7, "repeated_lines": 1 / 3}
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not features[0].any()


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(0).random((4000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(int)

    def evaluate_accuracy(num_interactions: int) -> float:
        fitted = fit_additive_model(
            features[:3000], labels[:3000], 40, num_interactions, 0.1
        )
        assert [term.features for term in fitted.terms[4:]] == [
            (1, 3)
        ] * num_interactions
        return ((fitted.probabilities(features[3000:]) > 0.5) == labels[3000:]).mean()

    assert evaluate_accuracy(0) < 0.6 and evaluate_accuracy(1) > 0.93
