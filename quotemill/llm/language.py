"""Identify languages by multinomial naive Bayes over hashed character n-grams.

N-grams are extracted from lower-cased words padded with a space on each side. A batch of texts is
thus the product of two sparse matrices, texts by words and words by n-grams, and each distinct word
in the batch is hashed and scored once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotemill.llm.texts import (
    WordBatch,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    mix64,
    slice_batch,
    to_bytes,
    sanitized_text,
)

UNDETERMINED = "und"
_MAX_NGRAM_LENGTH = 4
# Size limit for the broadcast matrix: 64 MiB, or 128 languages at the default bucket count.
_MAX_MATRIX_CELLS = 1 << 24


class LanguageModel(NamedTuple):
    """The sorted languages, their log-priors, and a row of n-gram log-probabilities for each."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(
    docs: DataFrame, hash_bits: int = 17, smoothing: float = 0.1
) -> LanguageModel:
    """Fit the model on every ``text`` with a non-null ``lang``. Rows are not deduplicated.

    Counts are pre-aggregated before the shuffle, so a dominant language does not cause skew.
    Raises ``ValueError`` if there are more languages than fit in the broadcast matrix.
    """
    n_buckets = 1 << hash_bits
    examples = docs.select(col("lang").cast("string"), sanitized_text()).dropna(
        subset="lang"
    )
    max_languages = _MAX_MATRIX_CELLS // n_buckets
    language_counts = sorted(
        examples.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(language_counts) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages need fewer hash bits than {hash_bits}"
        )
    languages = [language for language, _ in language_counts]

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                counts = _count_ngrams(texts, n_buckets)
                nonzero = np.flatnonzero(counts)
                row_offset = languages.index(language.as_py()) * n_buckets
                yield pa.record_batch(
                    {"cell": row_offset + nonzero, "count": counts[nonzero]}
                )

    partial_counts = examples.mapInArrow(
        count_partition_ngrams, "cell long, count double"
    )
    cells, totals = partial_counts.groupBy("cell").sum("count").toArrow().columns
    matrix = np.full((len(languages), n_buckets), smoothing, np.float32)
    matrix.put(cells.to_numpy(), totals.to_numpy() + smoothing)
    matrix /= matrix.sum(axis=1, keepdims=True)
    doc_counts = np.array([count for _, count in language_counts], float)
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), np.log(matrix, out=matrix)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, the most likely language, and its posterior as ``score``.

    Rows are scored independently, without a shuffle. Ties go to the language that sorts first.
    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    has no languages.
    """
    labels = [*model.languages, UNDETERMINED]
    log_priors = model.log_priors
    matrix = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)

    def predict_batch(texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), len(labels) - 1)
        posterior = np.zeros(len(texts))
        if len(log_priors):
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            joint = (_log_likelihoods(texts, matrix.value) + log_priors)[has_letter]
            predictions[has_letter] = joint.argmax(axis=1)
            posterior[has_letter] = 1 / np.exp(
                joint - joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        languages = pa.array(labels).take(predictions)
        return pa.StructArray.from_arrays([languages, posterior], ["lang", "score"])

    prediction = map_texts(predict_batch, "struct<lang: string, score: double>")
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def _hash_ngrams(
    words: pa.Array, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash buckets of all n-grams and the count per word."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(words).cast(pa.string()), "", " "
    )
    code_points = np.frombuffer(
        to_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(padded).to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = mix64(hashes[:-1] + code_points[offset:])
        counts = np.maximum(lengths - offset, 0)
        yield hashes.view(np.int64)[concat_ranges(starts, counts)] & (
            n_buckets - 1
        ), counts


def _count_ngrams(texts: pa.Array, n_buckets: int) -> np.ndarray:
    totals = np.zeros(n_buckets)
    for chunk in slice_batch(texts):
        words = WordBatch.of(texts[chunk])
        word_counts = np.bincount(words.codes, minlength=len(words.distinct)).astype(
            float
        )
        for buckets, counts in _hash_ngrams(words.distinct, n_buckets):
            totals += np.bincount(buckets, np.repeat(word_counts, counts), n_buckets)
    return totals


def _log_likelihoods(texts: pa.Array, log_probs: np.ndarray) -> np.ndarray:
    words = WordBatch.of(texts)
    ngrams = [
        (buckets, lengths_to_offsets(n))
        for buckets, n in _hash_ngrams(words.distinct, log_probs.shape[1])
    ]
    word_scores = (
        sum(segment_sums(row[buckets], offsets) for buckets, offsets in ngrams)
        for row in log_probs
    )
    return np.column_stack(
        [words.total(scores.astype(float)) for scores in word_scores]
    )
