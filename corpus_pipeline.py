"""Pipeline that converts a raw corpus into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its result is
materialized as Parquet and read back, so later stages never recompute earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
    struct,
)

from quotemill.llm import curriculum, jaccard, pii, toxicity
from quotemill.llm.pii_examples import generate_examples
from quotemill.llm.queries import DECISION_THRESHOLD, packed_tokens
from quotemill.sources.tables import read_table
from quotemill.workspace import store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the documents and labels in ``sf_dir``."""
    corpus = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    return toxicity.drop_toxic(
        docs, toxicity.fit_from_labels(corpus, labels), DECISION_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by Jaccard similarity of five-word shingles, at a threshold of 0.8."""
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``."""
    masked = pii.mask_pii(docs, pii.fit_tagger(generate_examples(spark)))
    return masked.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and sort them for training."""
    return curriculum.build_mixed_corpus(docs, curriculum.plan_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the sampled documents and pack them into sequences, preserving their stored order.

    Each row is a document segment with its token ``ids`` and its position in a sequence.
    """
    # The ID only needs to increase within a file split, and that order is stable across retries.
    sort_keys = (
        input_file_name(),
        input_file_block_start(),
        monotonically_increasing_id(),
    )
    return packed_tokens(docs.withColumn("draw", struct(*sort_keys)), order="draw")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
