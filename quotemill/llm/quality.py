"""Classify text quality with an additive model over document-level statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.additive_model import AdditiveModel, fit_additive_model
from quotemill.llm.frames import get_binary_labels, sample_texts
from quotemill.llm.texts import (
    WordBatch,
    count_row_code_pairs,
    map_texts,
    mix64,
    to_bytes,
)

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "blanks": " \t",
    "full_stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@[\\]^_`{|}~",
}
FEATURES = (
    *_CHARACTER_CLASSES,
    "word_count",
    "word_length",
    "short_words",
    "capitalised_words",
    "alphabetic_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_word_pairs",
    "words_per_line",
    "repeated_lines",
    "finished_lines",
)
"""Feature names in model order. All are fractions except the word count and the two mean lengths."""


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    num_rounds: int = 60,
    num_interactions: int = 8,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Train the quality model on ``docs`` with binary ``labels`` (``doc_id``, ``quality``).

    Executors extract ``FEATURES`` from at most ``max_examples`` labelled texts, and the model's
    lookup tables are fitted to them by boosting. Null labels are skipped, and examples are
    deduplicated by id. With no examples, the model scores every text 0.5.
    """
    features = map_texts(
        lambda texts: pa.array(list(text_features(texts))), "array<double>"
    )
    examples = (
        sample_texts(docs, get_binary_labels(labels, "quality"), max_examples)
        .select("doc_id", "label", features.alias("features"))
        .groupBy("doc_id", "label")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        feature_matrix,
        examples["label"].to_numpy(),
        num_rounds,
        num_interactions,
        learning_rate,
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add or replace ``score``, the probability that ``text`` is high quality.

    Rows are scored independently, without a shuffle. A null text is treated as empty, so all its
    features are 0.
    """
    score = map_texts(
        lambda texts: pa.array(model.probabilities(text_features(texts))), "double"
    )
    return docs.withColumn("score", score)


def text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURES`` order."""
    words = WordBatch.of(texts)
    features = (
        _character_shares(texts)
        | _word_features(words)
        | _line_features(texts, words.counts)
    )
    return np.column_stack([features[name] for name in FEATURES])


def _character_shares(texts: pa.Array) -> dict[str, np.ndarray]:
    num_classes = len(_CHARACTER_CLASSES) + 1
    class_lookup = np.full(256, num_classes - 1, np.uint8)
    for index, chars in enumerate(_CHARACTER_CLASSES.values()):
        class_lookup[list(chars.encode())] = index
    data, offsets = to_bytes(texts)
    bin_indices = np.repeat(np.arange(len(texts)) * num_classes, np.diff(offsets))
    bin_indices += class_lookup[data]
    counts = np.bincount(bin_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    return dict(zip(_CHARACTER_CLASSES, counts.T / np.maximum(np.diff(offsets), 1)))


def _mean_per_text(batch: WordBatch, values: pa.Array) -> np.ndarray:
    return batch.total(values.cast(pa.float64()).to_numpy()) / np.maximum(
        batch.counts, 1
    )


def _share_per_text(
    batch: WordBatch, rows: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    return np.bincount(rows, weights, len(batch.counts)) / np.maximum(batch.counts, 1)


def _word_features(words: WordBatch) -> dict[str, np.ndarray]:
    rows = words.rows
    codes = words.codes
    lengths = pc.utf8_length(words.distinct)
    term_rows, _, term_counts = count_row_code_pairs(rows, codes)
    max_term_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_term_counts, term_rows, term_counts)

    bigram_ends = np.flatnonzero(rows[1:] == rows[:-1]) + 1
    left_codes = codes[bigram_ends - 1].astype(np.int64)
    right_codes = codes[bigram_ends]
    bigram_rows, _, bigram_counts = count_row_code_pairs(
        rows[bigram_ends], mix64(left_codes << 32 | right_codes)
    )
    return {
        "word_count": words.counts,
        "word_length": _mean_per_text(words, lengths),
        "short_words": _mean_per_text(words, pc.is_in(lengths, pa.array([2, 3]))),
        "capitalised_words": _mean_per_text(words, pc.utf8_is_upper(words.distinct)),
        "alphabetic_words": _mean_per_text(words, pc.utf8_is_alpha(words.distinct)),
        "distinct_words": _share_per_text(words, term_rows),
        "commonest_word": max_term_counts / np.maximum(words.counts, 1),
        "doubled_words": _share_per_text(
            words, rows[bigram_ends[left_codes == right_codes]]
        ),
        "repeated_word_pairs": _share_per_text(words, bigram_rows, bigram_counts - 1),
    }


def _line_features(texts: pa.Array, word_counts: np.ndarray) -> dict[str, np.ndarray]:
    lines = WordBatch.from_lists(pc.split_pattern(texts, "\n"))
    line_rows, _, occurrences = count_row_code_pairs(lines.rows, lines.codes)
    return {
        "words_per_line": word_counts / np.maximum(lines.counts, 1),
        "repeated_lines": _share_per_text(lines, line_rows, occurrences - 1),
        "finished_lines": _mean_per_text(
            lines, pc.ends_with(pc.ascii_rtrim(lines.distinct, '\r ")'), ".")
        ),
    }
