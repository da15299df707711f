"""Tests that the data mix meets its targets and each source follows its training schedule."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import collect_list, flatten, lit

from quotemill.llm.curriculum import build_mixed_corpus, plan_mix, training_order
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, with_conflicting_columns
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    sources = rng.choices(
        ["big", "Z", "é", "tiny", "a", None], [60, 15, 10, 1, 8, 6], k=600
    )
    texts = ["w " * rng.randint(1, 40) for _ in sources] + [
        None,
        "",
        "a b\x0bc",
        "w " * 3000,
    ]
    sources += ["void", "a", "a", "big"]
    return [
        (n, text, None, source) for n, (text, source) in enumerate(zip(texts, sources))
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    edge_cases = [rows[0], (1, None, None, "a"), (None, "no id", None, "a")]
    return with_conflicting_columns(
        spark.createDataFrame(rows + edge_cases, DOCUMENTS_SCHEMA)
    )


@pytest.fixture(scope="module")
def plan(docs):
    return plan_mix(docs).checkpoint()


def _expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: n % 3 + 1 for n, source in enumerate(sorted_sources)}, {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(weights.values())
        over_cap = [
            source for source in weights if weights[source] * scale > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in weights.items()
            }
        capped |= {source: 3 * sizes[source] for source in over_cap}
        weights = {source: weights[source] for source in weights.keys() - over_cap}


def test_each_source_is_within_half_a_document_of_capped_target(rows, plan):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = defaultdict(int)
    for _, text, _, source in rows:
        sizes[source] += (size := len(re.findall(r"[^ \t-\r]+", text or "")))
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    targets = _expected_targets(sizes)
    plan_rows = plan.collect()
    assert sorted(row.doc_id for row in plan_rows) == list(range(len(rows)))
    assert targets["tiny"] == 3 * sizes["tiny"] and targets["big"] < sizes["big"]
    for row in plan_rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == len(row.positions) * row.size <= 3 * row.size
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in targets
    )


def test_samples_short_documents_when_long_ones_would_overshoot_target(spark):
    sizes = [5000] * 4 + [20] * 2000
    rows = [
        (n, "w " * size, None, "abc"[n // len(sizes)])
        for n, size in enumerate(sizes * 3)
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    for share in (0.2, 0.45):
        totals_df = plan_mix(docs, share=share).groupBy("source", "target").sum("taken")
        assert all(
            abs(sampled_size - target) <= 10
            for _, target, sampled_size in totals_df.collect()
        )


def test_plan_is_independent_of_partitioning(scattered, docs, plan):
    repartitioned_plan = plan_mix(docs.repartition(5))
    assert_same_rows(repartitioned_plan, plan)
    assert not re.search(
        "Python|Arrow|Pandas", repartitioned_plan._jdf.queryExecution().toString()
    )


def test_documents_are_ordered_by_sampled_position(docs, plan):
    steps = training_order(plan).orderBy("step").collect()
    assert [row.step for row in steps] == list(range(1, len(steps) + 1))
    assert np.all(np.diff([0, *(row.position for row in steps), 1]) >= 0)
    mixed_df = build_mixed_corpus(docs, plan)
    assert mixed_df.columns == docs.columns
    assert [row.doc_id for row in mixed_df.collect()] == [row.doc_id for row in steps]


def test_sources_follow_their_schedules(spark):
    schedules = {
        "fading": [2.0, 0.0],
        "late": [0.0, 0.0, 1.0],
        "gap": [1.0, 0.0, 0.0, 1.0, 3.0],
    }
    schedules_df = spark.createDataFrame(
        schedules.items(), "source string, schedule array<double>"
    )
    rows = [(n, "a b", None, source) for n, source in enumerate(list(schedules) * 500)]
    plan = plan_mix(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        lambda sources_df: sources_df.join(schedules_df, "source").withColumn(
            "weight", lit(1)
        ),
        share=2,
    )
    progress = np.linspace(0, 1, 2001)
    positions_df = plan.groupBy("source").agg(flatten(collect_list("positions")))
    for source, positions in positions_df.collect():
        rates = schedules[source]
        cumulative_rate = np.interp(
            progress, np.linspace(0, 1, len(rates)), rates
        ).cumsum()
        empirical_cdf = np.searchsorted(np.sort(positions), progress) / 1000
        assert (
            np.abs(empirical_cdf - cumulative_rate / cumulative_rate[-1]).max() < 0.003
        )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    assert [row.taken for row in plan_mix(documents(spark, texts)).collect()] == [
        0
    ] * len(texts)
