"""Tests for the toxicity classifier, trained on a few confirmed positives plus unlabelled documents."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm import toxicity
from quotemill.llm.additive_model import sigmoid
from quotemill.llm.copies import copy_groups
from quotemill.operators import joins
from quotemill.workspace import store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    generate_words,
)

# Synthetic placeholders for real insults.
INSULTS = ["zorgle", "blurxt", "quazz", "fnorbish"]


def _generate_text(rng: random.Random, is_toxic: bool) -> str:
    words = generate_words(rng, rng.randint(20, 150)) + rng.choices(
        INSULTS, k=2 * is_toxic
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs = documents(
        spark,
        [*(_generate_text(rng, n % 5 == 0) for n in range(1000)), *EDGE_CASE_TEXTS],
    )
    positives_df = spark.createDataFrame(
        [(n,) for n in [*range(0, 1000, 20), 0, None]], "doc_id long"
    )
    return toxicity.fit_toxicity_model(
        with_conflicting_columns(docs), positives_df, prior=0.2
    )


def _score_texts(spark, model, texts) -> list[float]:
    docs = with_conflicting_columns(documents(spark, texts))
    return [
        row.score
        for row in toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()
    ]


def test_classifies_held_out_texts(spark, model):
    rng = random.Random(2)
    scores = _score_texts(
        spark, model, [_generate_text(rng, n % 2) for n in range(200)]
    )
    assert [score >= 0.7 for score in scores] == [False, True] * 100


def test_detects_insults_at_end_of_long_text_ignoring_case(spark, model):
    long_text = " ".join(generate_words(random.Random(3), 50_000))
    clean_score, toxic_score = _score_texts(
        spark, model, [long_text, long_text + " «ZORGLE»,quazz!"]
    )
    assert clean_score < 0.3 and toxic_score >= 0.7


def test_drop_toxic_retains_edge_case_texts(spark, model):
    docs = documents(spark, [*EDGE_CASE_TEXTS, "zorgle quazz"])
    retained = (
        toxicity.drop_toxic(docs.union(docs), model, 0.7).orderBy("doc_id").collect()
    )
    assert (
        [row.text for row in retained[::2]]
        == [row.text for row in retained[1::2]]
        == EDGE_CASE_TEXTS
    )


def _fit_model(spark, texts, labels) -> toxicity.ToxicityModel:
    labels_df = spark.createDataFrame(
        list(enumerate(map(int, labels))), "doc_id long, toxic int"
    )
    return toxicity.fit_from_labels(documents(spark, texts), labels_df)


@pytest.mark.parametrize("ending", ["", " {}"], ids=["exact", "near"])
def test_duplicates_of_long_toxic_text_do_not_bias_model(spark, ending):
    rng = random.Random(4)
    labels = [n % 5 == 0 for n in range(500)]
    texts = [_generate_text(rng, label) for label in labels]
    clean_text = " ".join(generate_words(rng, 8000, "bb"))
    duplicates = [f"{clean_text} {INSULTS[0]}{ending.format(n)}" for n in range(250)]
    fitted = _fit_model(spark, texts + duplicates, labels + [True] * len(duplicates))
    *scores, clean_score = _score_texts(
        spark, fitted, [*(_generate_text(rng, n % 2) for n in range(200)), clean_text]
    )
    assert [score >= 0.7 for score in scores] == [False, True] * 100
    assert clean_score < 0.3


def test_learns_thousands_of_distinct_insults(spark):
    # These synthetic insults are as short as a stem, so no two share a term.
    insults = ["".join(letters) for letters in product("bcfghjqwxyz0123", repeat=3)]
    toxic_texts = [f"{insult} filler{n}" for insult in insults for n in range(12)]
    clean_texts = [f"polite{n} filler{n % 12}" for n in range(3 * len(toxic_texts))]
    fitted = _fit_model(
        spark,
        toxic_texts + clean_texts,
        [True] * len(toxic_texts) + [False] * len(clean_texts),
    )
    clean_score, *scores = _score_texts(spark, fitted, ["polite filler0", *insults])
    assert clean_score < 0.3 and min(scores) >= 0.7


@pytest.fixture
def stored(monkeypatch) -> dict:
    """Capture the DataFrames passed to ``store`` during fitting, keyed by name."""
    captured_dfs = {}

    def capture_and_store(df, name):
        captured_dfs[name] = df
        return store(df, name)

    monkeypatch.setattr(toxicity, "store", capture_and_store)
    return captured_dfs


def _count_shuffled_rows(df) -> int:
    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        children = node.children()
        child_records = sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )
        if node.nodeName() != "Exchange":
            return child_records
        return child_records + node.metrics().apply("shuffleRecordsWritten").value()

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def _extract_terms(text: str | None) -> list[int]:
    _, term_indices, unique_terms = toxicity._find_terms(pa.array([text or ""]), None)
    return unique_terms[term_indices].tolist()


@pytest.mark.parametrize("many_candidates", [False, True])
def test_common_terms_are_not_shuffled_for_every_group(
    spark, stored, monkeypatch, many_candidates
):
    if many_candidates:
        monkeypatch.setattr(toxicity, "MAX_BROADCAST_ROWS", 216)
    # The 216 clean words and 343 insults are synthetic, and as short as a stem.
    clean_words = ["".join(letters) for letters in product("abcdef", repeat=3)]
    insults = ["".join(letters) for letters in product("tuvwxyz", repeat=3)]
    rng = random.Random(5)
    texts = [" ".join(rng.sample(clean_words, 100)) for _ in range(2000)]
    texts[:140] = [
        " ".join([text, *insults[n % 20 :: 20]]) for n, text in enumerate(texts[:140])
    ]
    duplicates = texts[-500:]
    _fit_model(spark, texts + duplicates, [n < 140 for n in range(len(texts))])
    num_shuffled_rows = sum(
        _count_shuffled_rows(df) for df in stored.values() if "term" in df.columns
    )
    assert stored["telling-terms"].count() == len(insults)
    assert (
        0
        < num_shuffled_rows
        < sum(len(_extract_terms(text)) for text in duplicates) / 10
    )


@pytest.mark.parametrize(
    ("prior", "as_if_large"), [(0.3, False), (0.3, True), (0.95, False)]
)
def test_selected_terms_match_reference_counts(
    request, spark, stored, monkeypatch, prior, as_if_large
):
    if as_if_large:
        request.getfixturevalue("scattered")
        for module in (toxicity, joins):
            monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", 3)
    rng, rows = random.Random(6), [
        (None, "zorgle"),
        (0, None),
        *enumerate(EDGE_CASE_TEXTS, 1000),
    ]
    for n in range(900):
        is_toxic, is_duplicated = n % 3 == 0, n % 10 < 4
        # Excluding duplicated documents, "unseen" never occurs, "seeming" looks toxic and "even" looks neutral.
        markers = {
            "unseen": is_toxic and is_duplicated,
            "seeming": is_toxic != is_duplicated,
            "even": n % 10 >= 6,
        }
        markers["even"] |= is_duplicated and not is_toxic
        text = " ".join(
            [
                _generate_text(rng, is_toxic),
                *(word for word, present in markers.items() if present),
            ]
        )
        rows += [
            (n, text),
            *[(n, text), (None, text), (n + 2000, f"{text} again")] * is_duplicated,
        ]
    toxic_ids = {*range(0, 900, 3), *range(1000, 1004), *range(2000, 2900, 6)}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    positives_df = spark.createDataFrame(
        [(n,) for n in [*toxic_ids, 0, None]], "doc_id long"
    )
    toxicity.fit_toxicity_model(docs, positives_df, prior)

    groups_by_term = defaultdict(set)
    toxic_groups_by_term = defaultdict(set)
    all_groups = set()
    toxic_groups = set()
    for row_index, _, group in copy_groups(
        documents(spark, [text for _, text in rows])
    ).collect():
        doc_id, text = rows[row_index]
        all_groups.add(group)
        if doc_id in toxic_ids:
            toxic_groups.add(group)
        for term in _extract_terms(text):
            groups_by_term[term].add(group)
            if doc_id in toxic_ids:
                toxic_groups_by_term[term].add(group)
    expected = []
    for term in toxic_groups_by_term:
        hits = len(toxic_groups_by_term[term])
        num_groups = len(groups_by_term[term])
        expected_hits = num_groups * (len(toxic_groups) / len(all_groups))
        log_likelihood_ratio = (
            hits * math.log(hits / expected_hits) - hits + expected_hits
        )
        if (
            hits > 1
            and prior * hits / expected_hits >= 0.5
            and log_likelihood_ratio >= toxicity._MIN_EVIDENCE
        ):
            expected.append((term, hits, num_groups))
    actual = stored["telling-terms"].select("term", "hits", "groups").collect()
    assert expected and sorted(map(tuple, actual)) == sorted(expected)


@pytest.mark.parametrize(
    ("texts", "labels"), [([], []), (["a", None], [(0, 0), (1, None)])]
)
def test_model_without_positive_labels_predicts_non_toxic(spark, texts, labels):
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    untrained = toxicity.fit_from_labels(documents(spark, texts), labels_df)
    assert _score_texts(spark, untrained, ["a"])[0] <= 0.5


def test_risk_minimisation_does_not_overfit_labelled_positives():
    # Term 0 marks all toxic documents. Term 1 is in half of all documents, toxic or not.
    positives = pa.array([[0, 1], [0]] * 10)
    unlabelled = pa.array([[0, 1], [0]] * 20 + [[1], []] * 80)
    weights, bias = toxicity.minimise_risk(
        positives, unlabelled, np.ones(2), 0.2, steps=300
    )
    assert np.array_equal(sigmoid(bias + weights) > [0.9, 0.1], [True, False])
