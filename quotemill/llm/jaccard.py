"""Find and cluster near-duplicate documents with an exact Jaccard join on word n-grams.

The join follows Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
Detection" (2008). With shingles ordered rarest first, similar sets share one in their short
prefixes. Documents are joined on prefix shingles, candidate pairs are pruned by length, position
and suffix filters, and each remaining pair is verified once.

A large group of duplicates would still produce all its pairs, so identical sets are deduplicated
first. When only clusters are needed, the *postings* of a shingle are then joined to a single leader
posting. After that, only pairs that aren't connected yet matter, and all of those are checked.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    sha2,
    size,
    struct,
    when,
    xxhash64,
)

from quotemill.llm.components import components
from quotemill.llm.frames import freeing_shuffles, deduplicate_by_id
from quotemill.llm.shingles import PARITY_WORDS, build_shingle_sets
from quotemill.llm.texts import to_bytes
from quotemill.operators.joins import lookup_join
from quotemill.workspace import store

# Resample leaders while unresolved pairs exceed this many per active posting and keep decreasing.
_PAIRS_PER_POSTING = 16
_SUFFIX_PIVOTS = 15


class SimilarPairs(NamedTuple):
    """The full similarity join result, with one representative per distinct shingle set."""

    members: DataFrame
    """Every ``doc_id`` with its ``representative``, the lowest id that has the same shingles."""
    links: DataFrame
    """One row of ``low`` and ``high`` per pair of similar representatives."""


def find_similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> SimilarPairs:
    """Find all similar pairs, handling nulls and duplicate ids as :func:`cluster_near_duplicates`.

    The output is quadratic in the number of near-duplicates of a text. To group or deduplicate
    them, use clustering, which avoids enumerating these pairs.
    """
    sets, exact_threshold = _prepare_shingle_sets(docs, width, threshold)
    matchable = sets.filter(size("prefix") > 0)
    duplicates = store(_find_duplicate_sets(matchable), "equal-sets")
    deduped = matchable.drop("shared").join(duplicates, "doc_id", "left_anti")
    postings = _build_postings(
        deduped.withColumn("component_id", col("doc_id")), exact_threshold
    )
    pairs = _verified(
        _generate_candidate_pairs(
            postings.filter("is_early"), postings, exact_threshold
        ),
        matchable,
        exact_threshold,
    )
    representative = coalesce("first", "doc_id").alias("representative")
    members = (
        sets.select("doc_id")
        .join(duplicates, "doc_id", "left")
        .select("doc_id", representative)
    )
    return SimilarPairs(members, pairs.filter("is_link").select("low", "high"))


def cluster_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard index of at least
    ``threshold``, and label each connected component with its lowest id.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``. A text under ``width`` words is one
    shingle. A null or blank text has no shingles and matches nothing. Rows with a null id are
    dropped, duplicate ids keep the greatest text, and other columns are ignored.
    """
    sets, exact_threshold = _prepare_shingle_sets(docs, width, threshold)
    roots = _find_components(sets.filter(size("prefix") > 0), exact_threshold)
    component_id = coalesce("component_id", "doc_id").alias("component_id")
    clusters = sets.select("doc_id", col("size").alias("n_shingles")).join(
        roots, "doc_id", "left"
    )
    return clusters.select("doc_id", "n_shingles", component_id)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, one row per id."""
    clusters = cluster_near_duplicates(docs, width, threshold)
    duplicates = clusters.filter(col("doc_id") != col("component_id")).select("doc_id")
    deduped = deduplicate_by_id(docs, "doc_id", ["text"])
    return deduped.join(store(duplicates, "copies"), "doc_id", "left_anti").select(
        deduped["*"]
    )


def _prepare_shingle_sets(
    docs: DataFrame, width: int, threshold: float
) -> tuple[DataFrame, Fraction]:
    """Return the stored shingle sets of all documents and the threshold as an exact fraction."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must lie in (0, 1]"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    docs = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), "text"), "doc_id", ["text"]
    )
    with freeing_shuffles(docs.sparkSession):
        return (
            store(build_shingle_sets(docs, width, exact_threshold), "shingle-sets"),
            exact_threshold,
        )


def _find_components(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for each document connected to a lower id."""
    duplicates = store(_find_duplicate_sets(sets), "equal-sets")
    deduped = sets.select("doc_id", "size", "unique", "prefix").join(
        duplicates, "doc_id", "left_anti"
    )
    postings = _build_postings(
        deduped.withColumn("component_id", col("doc_id")), threshold
    )
    # The posting with the earliest relative position in its set is most likely to match all others.
    probes = _select_top_postings(postings, expr("rest / size"))
    results = []
    pair_counts = []
    is_last = False
    while True:
        pairs = _generate_candidate_pairs(probes, postings, threshold)
        for verified_pairs in results:
            pairs = pairs.join(verified_pairs, ["low", "high"], "left_anti")
        results.append(store(_verified(pairs, sets, threshold), "verified-pairs"))
        edges = (result.filter("is_link").select("low", "high") for result in results)
        roots = components(reduce(DataFrame.union, edges, duplicates), "doc_id")
        if is_last:
            return roots

        relabelled = deduped.join(roots, "doc_id", "left")
        relabelled = relabelled.withColumn(
            "component_id", coalesce("component_id", "doc_id")
        )
        postings = _filter_active_postings(
            _build_postings(relabelled, threshold), threshold
        )
        postings = store(
            lookup_join(postings, sets["doc_id", "parity"], ["doc_id"]), "open-postings"
        )
        minority_postings = postings.filter("is_outsider")
        remaining_pairs, remaining_postings = postings.agg(
            F.sum(when(col("is_outsider"), col("rivals"))), count("*")
        ).first()
        if not remaining_pairs:
            return roots
        pair_counts.append(remaining_pairs)
        has_stalled = len(pair_counts) > 2 and remaining_pairs > pair_counts[-3] / 2
        is_last = (
            has_stalled or remaining_pairs <= _PAIRS_PER_POSTING * remaining_postings
        )
        # A random leader most likely belongs to the largest cluster that is still unconnected.
        random_score = xxhash64("doc_id", lit(len(pair_counts)))
        probes = (
            minority_postings
            if is_last
            else _select_top_postings(minority_postings, random_score)
        )


def _find_duplicate_sets(sets: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to the lowest id with an identical set, excluding self-matches."""
    digests = sets.filter("unique = 0").select(
        "doc_id", sha2("shared", 256).alias("digest")
    )
    min_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    return (
        lookup_join(digests, min_ids, ["digest"])
        .select("doc_id", "first")
        .filter("doc_id != first")
    )


def _build_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build one row per document and prefix ``key``; ``rest`` counts the shingles from that key on.

    ``is_early`` is true if those shingles are enough to match a set of the same size. It always
    holds in the smaller of two similar sets for the first key they share.
    """
    num = threshold.numerator
    den = threshold.denominator
    return (
        sets.select("*", posexplode("prefix").alias("index", "key"))
        .withColumn("rest", expr("size - unique - index"))
        .withColumn("is_early", (num + den) * col("rest") >= 2 * num * col("size"))
        .drop("prefix", "index")
    )


def _select_top_postings(postings: DataFrame, score: Column) -> DataFrame:
    """Return the ``is_early`` posting with the highest ``score`` for each key."""
    top_posting = F.max(struct(score, struct("*").alias("posting"))).alias("lead")
    return (
        postings.filter("is_early")
        .groupBy("key")
        .agg(top_posting)
        .select("lead.posting.*")
    )


def _filter_active_postings(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep the postings that could still link two components.

    Each such pair includes a posting outside the component with the most postings for that key,
    flagged as ``is_outsider``. ``rivals`` is the key's total posting count.
    """
    num = threshold.numerator
    den = threshold.denominator
    min_size = F.min(when(col("is_early"), col("size"))).alias("smallest")
    component_stats = postings.groupBy("key", "component_id").agg(
        count("*").alias("members"), min_size
    )
    key_stats = component_stats.groupBy("key").agg(
        max_by("component_id", "members").alias("largest_party"),
        count("*").alias("parties"),
        F.sum("members").alias("rivals"),
        F.min("smallest").alias("smallest"),
    )
    is_minority = (col("component_id") != col("largest_party")).alias("is_outsider")
    return (
        lookup_join(postings, key_stats.filter("parties > 1"), ["key"])
        .filter((num + den) * col("rest") >= num * (col("size") + col("smallest")))
        .select(*postings.columns, "rivals", is_minority)
    )


def _generate_candidate_pairs(
    probes: DataFrame, postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return distinct cross-component candidate pairs (``low``, ``high``) that share a key.

    Two sets are similar if (1 + t) overlap >= t (sum of sizes), i.e. their symmetric difference is
    at most (1 - t) / (1 + t) of that sum. The filters assume the join key is the first shingle the
    two sets share, so a similar pair always passes at its actual first shared key.
    """
    num = threshold.numerator
    den = threshold.denominator
    a, b = col("a"), col("b")
    total_size = a["size"] + b["size"]
    length_filter = den * least(a["size"], b["size"]) >= num * greatest(
        a["size"], b["size"]
    )
    position_filter = (num + den) * least(a["rest"], b["rest"]) >= num * total_size
    # Parity bitmaps only justify their size once a posting can join to more than one leader.
    words = range(PARITY_WORDS if "parity" in postings.columns else 0)
    parity_diffs = (a["parity"][word].bitwiseXOR(b["parity"][word]) for word in words)
    min_difference = sum(map(bit_count, parity_diffs), a["unique"] + b["unique"])
    parity_filter = (num + den) * min_difference <= (den - num) * total_size
    early_key = explode(array_distinct(array(lit(True), ~col("is_early")))).alias(
        "is_early"
    )
    candidates = probes.select("key", struct(*probes.columns).alias("a"), early_key)
    candidates = lookup_join(
        postings.withColumn("b", struct("*")), candidates, ["key", "is_early"]
    )
    ids = a["doc_id"], b["doc_id"]
    return (
        candidates.filter(
            (a["component_id"] != b["component_id"])
            & length_filter
            & position_filter
            & parity_filter
        )
        .select(least(*ids).alias("low"), greatest(*ids).alias("high"))
        .distinct()
    )


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Verify candidate pairs, adding ``is_link`` to flag those that meet the threshold."""
    num = threshold.numerator
    den = threshold.denominator

    def verify_overlap(
        low_keys: pa.Array, high_keys: pa.Array, needed: pa.Array
    ) -> pa.Array:
        buffers = (to_bytes(side) for side in (low_keys, high_keys))
        keys = (
            np.split(data.view(np.int64), offsets[1:-1] // 8)
            for data, offsets in buffers
        )
        return pa.array(map(overlap_reaches, *keys, needed.to_pylist()), pa.bool_())

    for side in ("low", "high"):
        lookup = sets.select("doc_id", "size", "shared").toDF(
            side, f"{side}_size", f"{side}_keys"
        )
        pairs = lookup_join(pairs, lookup, [side])
    min_overlap = expr(
        f"({num} * (low_size + high_size) + {num + den - 1}) DIV {num + den}"
    )
    is_link = arrow_udf(verify_overlap, "boolean")("low_keys", "high_keys", min_overlap)
    return pairs.select("low", "high", is_link.alias("is_link"))


def overlap_reaches(left: np.ndarray, right: np.ndarray, needed: int) -> bool:
    """Return whether two sorted sets share at least ``needed`` elements (``needed`` >= 1).

    The prefixes are intersected first. Before intersecting the much longer suffixes, both are
    partitioned at the same pivots: the shorter side of each partition bounds its overlap.
    """
    if min(len(left), len(right)) < needed:
        return False
    boundary = min(left[-needed], right[-needed])
    (left_prefix, left), (right_prefix, right) = (
        np.split(keys, [keys.searchsorted(boundary, "right")]) for keys in (left, right)
    )
    needed -= _intersection_size(left_prefix, right_prefix)
    pivots = right[:: len(right) // _SUFFIX_PIVOTS + 1]
    sizes = [
        np.diff(keys.searchsorted(pivots), append=len(keys)) for keys in (left, right)
    ]
    return bool(
        np.minimum(*sizes).sum() >= needed and _intersection_size(left, right) >= needed
    )


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return len(np.intersect1d(left, right, assume_unique=True))
