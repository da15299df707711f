"""Tests that language identification matches standard naive Bayes and works on held-out text."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from quotemill.llm.language import fit_language_model, identify_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_sentence,
    with_conflicting_columns,
)


def _predict_languages(spark, model, texts) -> list[tuple]:
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, texts)), model
    )
    return [
        (row.lang_pred, row.score) for row in predictions_df.orderBy("doc_id").collect()
    ]


def _fit_model(spark, examples, **kwargs):
    docs = spark.createDataFrame(examples, "lang string, text string")
    return fit_language_model(with_conflicting_columns(docs), **kwargs)


def test_classifies_held_out_and_edge_case_texts(spark):
    rng = random.Random(1)
    languages = list(SYLLABLES) * 30
    examples = [(lang, generate_sentence(rng, 50, lang)) for lang in languages]
    model = _fit_model(spark, [*examples, (None, "unknown"), ("aa", None)])
    predictions = _predict_languages(
        spark,
        model,
        [*(generate_sentence(rng, 5, lang) for lang in languages), *EDGE_CASE_TEXTS],
    )
    assert [lang for lang, _ in predictions[: len(languages)]] == languages
    for text, (lang, score) in zip(EDGE_CASE_TEXTS, predictions[len(languages) :]):
        assert (
            (lang in SYLLABLES) == any(map(str.isalpha, text or "")) == (0 < score <= 1)
        )


def test_posterior_matches_reference_naive_bayes(spark):
    def get_ngrams(text: str) -> list[str]:
        padded = [f" {word} " for word in text.lower().split()]
        return [
            w[i : i + n]
            for w in padded
            for n in range(1, 5)
            for i in range(len(w) - n + 1)
        ]

    examples = [("x", "Abé ab"), ("x", "ba"), ("y", "bé ba ab")]
    text = "ab bé"
    hash_bits = 20
    joint_probs = {}
    for lang, prior in (("x", 2 / 3), ("y", 1 / 3)):
        counts = Counter(
            ngram
            for label, train_text in examples
            if label == lang
            for ngram in get_ngrams(train_text)
        )
        total = counts.total() + 2**hash_bits
        joint_probs[lang] = prior * math.prod(
            (counts[ngram] + 1) / total for ngram in get_ngrams(text)
        )
    model = _fit_model(spark, examples, hash_bits=hash_bits, smoothing=1)
    ((lang, score),) = _predict_languages(spark, model, [text])
    assert (
        score == pytest.approx(joint_probs[lang] / sum(joint_probs.values()), rel=1e-4)
        and score > 0.5
    )


def test_breaks_ties_alphabetically(spark):
    assert _predict_languages(
        spark, _fit_model(spark, [("y", "a"), ("x", "a")]), ["a"]
    ) == [("x", 0.5)]


def test_predicts_undetermined_without_training_data(spark):
    model = _fit_model(spark, [])
    assert (
        _predict_languages(spark, model, ["a"]) == [("und", 0)]
        and _predict_languages(spark, model, []) == []
    )


def test_rejects_matrix_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="fewer hash bits"):
        _fit_model(spark, [(lang, "a") for lang in "xyz"], hash_bits=24)
