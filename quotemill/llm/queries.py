"""Queries that run each operator with production settings on the full tables in a data directory.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``,
``quality``, ``toxic``) and ``embeddings`` (``vec_id``, ``embedding``, ``label``). Queries that
train a model hold out a fixed fold of the documents, so their results show how it generalises.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    transform,
)

from quotemill.llm import (
    curriculum,
    jaccard,
    language,
    neighbours,
    packing,
    pii,
    quality,
    semantic_dedup,
    token_counts,
    toxicity,
)
from quotemill.llm.bpe import tokenizer_path
from quotemill.llm.pii_examples import generate_examples
from quotemill.llm.pii_patterns import PII_KINDS
from quotemill.sources.tables import read_table
from quotemill.workspace import store

DECISION_THRESHOLD = 0.7
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 2
CONTEXT_TOKENS = 512
_MANIFEST = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = quality.fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(quality.score_quality(docs, model), held_out)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label at cosine similarity 0.93 and flag which to keep."""
    return semantic_dedup.deduplicate_embeddings(
        read_table(spark, data_dir, "embeddings"), 0.93
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    labels = read_table(spark, data_dir, "labels")
    model = toxicity.fit_from_labels(docs.filter(~held_out), labels.filter(~held_out))
    return _select_predictions(toxicity.score_toxicity(docs, model), held_out)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampling plan for a corpus-sized mix, with each document's training ``steps``."""
    plan = store(curriculum.plan_mix(read_table(spark, data_dir, "documents")), "mix")
    samples = curriculum.training_order(plan)
    steps = samples.groupBy("doc_id").agg(
        sort_array(collect_list("step")).alias("steps")
    )
    return plan.join(steps, "doc_id", "left").withColumn(
        "steps", coalesce("steps", array())
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity 0.9 over three-word shingles."""
    return jaccard.cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), 3, 0.9
    )


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame, order: str | None = None) -> DataFrame:
    """Pack ``docs``, optionally by ``order``, and list each chunk with its token id checksum."""
    chunks = _chunks_with_checksums(docs, order).drop("ids")
    return packing.pack_chunks(chunks, SEQUENCE_TOKENS, order).select(*_MANIFEST)


def packed_tokens(docs: DataFrame, order: str | None = None) -> DataFrame:
    """Return the ``packing_manifest`` rows with their token ``ids``, for ``assemble_sequences``."""
    numbered = _chunks_with_checksums(docs, order).withColumn(
        "piece_id", monotonically_increasing_id()
    )
    chunks = store(numbered, "pieces")
    # Packing sorts and checkpoints repeatedly, so join the token ids afterwards to shuffle them once.
    packed = packing.pack_chunks(chunks.drop("ids"), SEQUENCE_TOKENS, order)
    return packed.join(chunks.select("piece_id", "ids"), "piece_id").select(
        *_MANIFEST, "ids"
    )


def _chunks_with_checksums(docs: DataFrame, order: str | None) -> DataFrame:
    tokenizer_file = tokenizer_path("word_bpe_49k.json")
    keep_columns = [order] if order else []
    chunks = packing.chunk_documents(
        docs, tokenizer_file, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS, keep_columns
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed ``CONTEXT_TOKENS``."""
    docs = read_table(spark, data_dir, "documents")
    counts = token_counts.count_tokens(docs, tokenizer_path("byte_bpe_50k.json"))
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus per-kind counts and a hash of the regex matches."""
    tagger = pii.fit_tagger(generate_examples(spark))
    detected = pii.detect_pii(read_table(spark, data_dir, "documents"), tagger)
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return detected.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
