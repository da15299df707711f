"""Toxicity classification from confirmed positives and an unlabelled corpus (PU learning).

A linear model over the terms of a text minimises the non-negative risk estimator of Kiryo, Niu,
du Plessis and Sugiyama, "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).
A term is a lowercased word or a fixed-length prefix used as its stem.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    lit,
    log,
    pmod,
    row_number,
    sort_array,
    xxhash64,
)

from quotemill.llm.additive_model import sigmoid
from quotemill.llm.copies import copy_groups, text_id
from quotemill.llm.frames import get_binary_labels
from quotemill.llm.texts import (
    WordBatch,
    count_row_code_pairs,
    from_bytes,
    hash_strings,
    map_texts,
    slice_batch,
    to_bytes,
    sanitized_text,
)
from quotemill.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    lookup_join,
)
from quotemill.workspace import store

_STEM_LENGTHS = (3, 5, 7)
_TYPOGRAPHIC_MARKS = "¡¿«»‘’‚“”„–—…"
# Minimum log-likelihood ratio for a term to be significantly overrepresented in the positives.
_MIN_EVIDENCE = 6.0
# Maximum terms selected per positive document. This prevents benign words from being treated as
# toxic when several positives quote the same passage.
_TERMS_PER_DOCUMENT = 8
# Approximate minimum number of groups sampled per term. Rarer terms have all their groups sampled.
_GROUPS_PER_TERM = 100
_STEP_SIZE = 0.2
_PULL_TO_START = 0.3


class ToxicityModel(NamedTuple):
    """Linear model in which a text's log-odds are ``bias`` plus the weights of its terms."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


def fit_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model from ``labels``, a reviewed random sample with ``doc_id`` and ``toxic`` columns.

    The toxic documents are the positives, and their fraction of the sample is the class prior,
    counting each duplicate group once. Documents labelled 0 are treated as unlabelled. Null labels
    and labels for documents missing from ``docs`` are ignored.
    """
    valid_labels = get_binary_labels(labels, "toxic")
    groups = copy_groups(docs)
    group_labels = (
        groups.join(valid_labels, "doc_id")
        .groupBy("group_id")
        .agg(F.max("label").alias("label"))
    )
    n_toxic, n_reviewed = group_labels.agg(
        count_if(col("label") == 1), count("*")
    ).first()
    confirmed = valid_labels.where(col("label") == 1)
    prior = (n_toxic + 1) / (n_reviewed + 2)
    return fit_toxicity_model(docs, confirmed, prior, groups=groups)


def fit_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    confirmed_sample: int = 20_000,
    unlabelled_sample: int = 50_000,
    steps: int = 300,
    groups: DataFrame | None = None,
) -> ToxicityModel:
    """Fit a model with each ``doc_id`` in ``confirmed`` as positive and all ``docs`` as unlabelled.

    Each group of exact or near-duplicates counts once throughout. Pass ``groups`` to reuse a
    precomputed ``copy_groups`` result. ``prior`` is the assumed fraction of toxic groups. Feature
    selection uses all of ``docs`` and ``confirmed``, regardless of size. Weights are then trained
    on samples of roughly the given numbers of groups, plus the groups that contain rare terms.
    If there are no positives or no terms distinguish them, every text scores ``prior``.
    """
    if not 0 < prior < 1:
        raise ValueError(f"The class prior must lie between 0 and 1, not {prior}")
    texts = docs.select(text_id(), sanitized_text())
    groups = copy_groups(docs) if groups is None else groups
    toxic = groups.join(confirmed.select("doc_id"), "doc_id", "semi")
    positives = store(
        lookup_join(texts, _get_group_lookup(toxic), ["text_id"]).distinct(),
        "confirmed",
    )
    sizes = groups.groupBy("group_id").count()
    marked = _mark_duplicates(texts, groups)
    n_toxic_groups = positives.select("group_id").distinct().count()
    n_groups = sizes.count()
    confirmed_rate = n_toxic_groups / max(n_groups, 1)
    indicative = _find_indicative_terms(positives, marked, prior, confirmed_rate)
    terms, hits, totals = _top_terms_per_positive(
        positives, store(indicative, "telling-terms")
    )
    if not len(terms):
        return ToxicityModel(terms, np.empty(0), float(_log_odds(prior)))

    # Initialise weights to each term's marginal log-odds gain, one standard error below its count.
    toxic_rate = prior * (np.sqrt(hits) - 0.5) ** 2 / (totals * confirmed_rate)
    init_weights = _log_odds(np.clip(toxic_rate, prior, 0.9)) - _log_odds(prior)
    grouped = marked.withColumn("group_id", coalesce("group_id", "text_id"))
    samples, sample_weights = zip(
        _sample_groups(positives, terms, hits, confirmed_sample / n_toxic_groups),
        _sample_groups(grouped, terms, totals, unlabelled_sample / n_groups),
    )
    return ToxicityModel(
        terms, *minimise_risk(*samples, init_weights, prior, steps, sample_weights)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the toxicity of ``text`` from 0 (clean) to 1 (toxic).

    Rows are scored independently, without a shuffle. Null and empty texts have no terms, so they
    score the same as clean text. Each term counts once, regardless of position or text length.
    """
    return docs.withColumn("score", _score(model))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with columns unchanged."""
    return docs.where(_score(model) < threshold)


def _score(model: ToxicityModel) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        rows, term_idx, _ = _find_terms(texts, model.terms)
        return pa.array(
            sigmoid(model.bias + np.bincount(rows, model.weights[term_idx], len(texts)))
        )

    return map_texts(score_batch, "double")


def _find_terms(texts: pa.Array, terms: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """Return the distinct (text index, term index) pairs and ``terms`` (all terms if None)."""
    translation = np.arange(256, dtype=np.uint8)
    translation[list(string.punctuation.encode())] = ord(" ")
    data, offsets = to_bytes(texts)
    words = WordBatch.of(from_bytes(translation[data], offsets))
    lower = pc.utf8_lower(pc.utf8_trim(words.distinct, _TYPOGRAPHIC_MARKS))
    stems = [pc.utf8_slice_codeunits(lower, 0, length) for length in _STEM_LENGTHS]
    hashes = np.column_stack([hash_strings(forms) for forms in (lower, *stems)]).view(
        np.int64
    )
    if terms is None:
        terms = pd.unique(hashes.ravel())
    word_terms = pd.Index(terms).get_indexer(hashes.ravel()).reshape(hashes.shape)
    positions = np.flatnonzero((word_terms >= 0).any(axis=1)[words.codes])
    rows, codes, _ = count_row_code_pairs(words.rows[positions], words.codes[positions])
    rows = np.repeat(rows, word_terms.shape[1])
    term_idx = word_terms[codes].ravel()
    return (
        *count_row_code_pairs(rows[term_idx >= 0], term_idx[term_idx >= 0])[:2],
        terms,
    )


def _get_group_lookup(members: DataFrame) -> DataFrame:
    """Return the text-to-group lookup table, broadcast if small enough to avoid shuffling texts."""
    distinct = store(members.select("text_id", "group_id").distinct(), "members")
    return broadcast_if_small(distinct, distinct.count())


def _mark_duplicates(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Add each text's ``group_id``, or null if its group has only one row in ``members``."""
    sizes = members.groupBy("group_id").count()
    duplicates = _get_group_lookup(
        lookup_join(members, sizes.where("count > 1"), ["group_id"], "semi")
    )
    marked = lookup_join(texts, duplicates, ["text_id"], "left")
    # A non-broadcast join shuffles the texts, so materialise it to avoid a shuffle on every pass.
    return (
        marked
        if duplicates.count() <= MAX_BROADCAST_ROWS
        else store(marked, "marked-texts")
    )


def _explode_terms() -> Column:
    """Explode ``text`` into one row per distinct ``term``."""

    def extract_terms(texts: pa.Array) -> pa.Array:
        rows, term_idx, vocab = _find_terms(texts, None)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, vocab[term_idx])

    return explode(map_texts(extract_terms, "array<long>")).alias("term")


def _term_occurrences(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return term occurrences separately for singletons (null ``group_id``) and duplicates.

    Each singleton is its own group, so singletons yield partial ``groups`` counts per ``term``.
    Duplicates yield one (``group_id``, ``term``) row for every term of every text.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_batch(batch["text"]):
                _, term_idx, vocab = _find_terms(batch["text"][part], None)
                distinct_idx, counts = np.unique(term_idx, return_counts=True)
                yield pa.record_batch({"term": vocab[distinct_idx], "groups": counts})

    singletons = marked.where("group_id IS NULL")
    duplicates = marked.where("group_id IS NOT NULL")
    singleton_counts = singletons.select("text").mapInArrow(
        count_terms, "term long, groups long"
    )
    return singleton_counts, duplicates.select("group_id", _explode_terms())


def _deduplicate_group_terms(group_terms: DataFrame) -> DataFrame:
    """Deduplicate (``group_id``, ``term``) into partial ``groups`` counts. Shuffles all rows."""
    return group_terms.distinct().select("term", lit(1).alias("groups"))


def _sum_term_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sum ``groups`` and ``hits`` per ``term``, treating a missing column as 0."""
    counts = left.unionByName(right, allowMissingColumns=True).fillna(
        0, ["groups", "hits"]
    )
    return counts.groupBy("term").agg(
        F.sum("groups").alias("groups"), F.sum("hits").alias("hits")
    )


def _prefilter_terms(
    group_terms: DataFrame, candidates: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Prefilter ``group_terms`` without a shuffle, keeping every row whose ``term`` is a candidate.

    If ``candidates`` is too large to broadcast, drop the most frequent ``rejected`` terms instead.
    A fixed number of frequent terms accounts for most of any text, regardless of corpus size.
    """
    if candidates.count() <= MAX_BROADCAST_ROWS:
        return group_terms.join(broadcast(candidates.select("term")), "term", "semi")
    most_common = rejected.orderBy(desc("groups"), "term").limit(MAX_BROADCAST_ROWS)
    return group_terms.join(broadcast(most_common.select("term")), "term", "anti")


def _find_indicative_terms(
    positives: DataFrame, marked: DataFrame, prior: float, confirmed_rate: float
) -> DataFrame:
    """Return each ``term`` estimated to occur mostly in toxic documents.

    ``groups`` is its group count in ``marked``, ``hits`` is its group count in ``positives``, and
    ``evidence`` is the log-likelihood ratio against chance. Duplicate groups are expensive to
    count, so they are processed last, after singleton counts have pruned most terms as too common.
    """
    marked_positives = _mark_duplicates(positives.drop("group_id"), positives)
    singleton_counts, duplicate_terms = _term_occurrences(marked)
    pos_singleton_counts, pos_duplicate_terms = _term_occurrences(marked_positives)
    hit_counts = pos_singleton_counts.union(
        _deduplicate_group_terms(pos_duplicate_terms)
    ).toDF("term", "hits")
    hits = col("hits")
    partial_counts = store(
        _sum_term_counts(singleton_counts, hit_counts).where(hits > 1), "term-counts"
    )

    # Hits are a lower bound on a term's group count, even before those groups have been counted.
    expected = greatest("groups", hits) * confirmed_rate
    evidence = hits * log(hits / expected) - hits + expected
    is_mostly_toxic = prior * hits / expected >= 0.5
    is_indicative = is_mostly_toxic & (evidence >= _MIN_EVIDENCE)
    # Counting more groups always lowers a term's toxic rate, but lowers its evidence only while
    # hits exceed the expected count. Being mostly toxic guarantees that only for prior <= 0.5.
    is_candidate = is_indicative if prior <= 0.5 else is_mostly_toxic
    candidates = partial_counts.where(is_candidate)
    duplicate_terms = _prefilter_terms(
        duplicate_terms, candidates, partial_counts.where(~is_candidate)
    )
    return (
        _sum_term_counts(candidates, _deduplicate_group_terms(duplicate_terms))
        .where((hits > 1) & is_indicative)
        .select("term", "hits", "groups", evidence.alias("evidence"))
    )


def _top_terms_per_positive(
    positives: DataFrame, indicative: DataFrame
) -> list[np.ndarray]:
    """Return ``term``, ``hits`` and ``groups`` for each positive's top terms by ``evidence``."""
    doc_terms = positives.select("text_id", _explode_terms())
    doc_terms = lookup_join(
        doc_terms, broadcast_if_small(indicative, indicative.count()), ["term"]
    )
    rank = row_number().over(
        Window.partitionBy("text_id").orderBy(desc("evidence"), "term")
    )
    top_terms = doc_terms.withColumn("rank", rank).where(
        col("rank") <= _TERMS_PER_DOCUMENT
    )
    selected = (
        top_terms.select("term", "hits", "groups").distinct().toArrow().sort_by("term")
    )
    return [column.to_numpy() for column in selected.columns]


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sample_groups(
    texts: DataFrame, terms: np.ndarray, counts: np.ndarray, share: float
) -> tuple[pa.ListArray, np.ndarray]:
    """Sample groups and return their term indices and inverse-probability weights.

    The sampling probability is ``share``, or higher for groups with a term rare in ``counts``.
    """
    term_probs = _GROUPS_PER_TERM / counts

    def find_term_indices(texts: pa.Array) -> pa.Array:
        rows, term_idx, _ = _find_terms(texts, terms)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, term_idx.astype(np.int32))

    def get_sampling_probs(term_lists: pa.Array) -> pa.Array:
        probs = np.full(len(term_lists), share)
        term_idx = term_lists.flatten().to_numpy()
        np.maximum.at(
            probs, term_lists.value_parent_indices().to_numpy(), term_probs[term_idx]
        )
        return pa.array(np.minimum(probs, 1))

    index = explode_outer(map_texts(find_term_indices, "array<int>")).alias("index")
    sample = (
        texts.select("group_id", index)
        .groupBy("group_id")
        .agg(sort_array(collect_set("index")).alias("held"))
        .withColumn("chance", arrow_udf(get_sampling_probs, "double")("held"))
        .where(pmod(xxhash64("group_id"), lit(2**52)) < col("chance") * 2**52)
        .toArrow()
        .sort_by("group_id")
    )
    return sample["held"].combine_chunks(), 1 / sample["chance"].to_numpy()


def minimise_risk(
    positives: pa.ListArray,
    unlabelled: pa.ListArray,
    start: np.ndarray,
    prior: float,
    steps: int,
    sample_weights: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by gradient descent on the non-negative PU risk with sigmoid loss.

    The negative-class risk is estimated as the unlabelled risk minus the positives' contribution.
    An estimate below zero indicates overfitting, so that step uses gradient ascent on it instead.
    Weights are regularised towards ``start`` and kept non-negative so that adding words cannot mask
    a toxic term. ``sample_weights`` holds the row weights of the positive and unlabelled samples.
    """
    initial = np.append(start, _log_odds(prior))
    parameters = initial.copy()
    pos_weights, unlabelled_weights = sample_weights or (
        np.ones(len(positives)),
        np.ones(len(unlabelled)),
    )

    def mean_score_and_grad(
        sample: pa.ListArray, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        rows = sample.value_parent_indices().to_numpy()
        term_idx = sample.flatten().to_numpy()
        scores = sigmoid(
            parameters[-1] + np.bincount(rows, parameters[term_idx], len(sample))
        )
        weighted = scores * weights / weights.sum()
        grads = weighted * (1 - scores)
        return weighted.sum(), np.append(
            np.bincount(term_idx, grads[rows], len(start)), grads.sum()
        )

    mean_square = np.zeros_like(parameters)
    for step in range(1, steps + 1):
        pos_score, pos_grad = mean_score_and_grad(positives, pos_weights)
        unlabelled_score, unlabelled_grad = mean_score_and_grad(
            unlabelled, unlabelled_weights
        )
        neg_risk = unlabelled_score - prior * pos_score
        neg_grad = unlabelled_grad - prior * pos_grad
        gradient = neg_grad - prior * pos_grad if neg_risk >= 0 else -neg_grad
        gradient += _PULL_TO_START * (parameters - initial) / len(unlabelled)
        mean_square += (gradient**2 - mean_square) / min(step, 20)
        parameters -= (
            _STEP_SIZE * (1 - step / steps) * gradient / (np.sqrt(mean_square) + 1e-12)
        )
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters[:-1], float(parameters[-1])
