"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"
SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po ve da".split(),
    "bb": "sch ung ber keit ach ü tz ein ge lich".split(),
    "cc": "да ко ми ру ве ля по ше ну ты".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "123 456",
    "😀 é́\0",
    "y" * 200_000,
    "ab cd " * 100_000,
]
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    *"label features size rank offset length start spans masked count key piece".split(),
    *"document row target weight component_id n_tokens lang_pred cells place Score a.b".split(),
)


def generate_words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_sentence(rng: random.Random, word_count: int, lang: str = "aa") -> str:
    return " ".join(generate_words(rng, word_count, lang)).capitalize() + "."


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    rows = [(doc_id, text, "aa", "web") for doc_id, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    missing_columns = [name for name in _CONFLICTING_COLUMNS if name not in df.columns]
    unorderable_columns = {"details": create_map(lit("seen"), lit(1))}
    return df.withColumns(
        dict.fromkeys(missing_columns, lit("mine")) | unorderable_columns
    )


def find_component_roots(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots
