"""Read and parse watchlists, stored as one JSON document ``{"tickers": [...]}`` per ``list_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    map_contains_key,
    map_entries,
    posexplode,
    regexp_replace,
    size,
    substr,
    transform,
    try_element_at,
    when,
)

from quotemill import filesystem
from quotemill.sources.landing import warn_of_hidden_files
from quotemill.sources.tables import read_parquet

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read ``list_id`` and ``doc`` from a Parquet table or from JSON files."""
    filesystem.require_path(spark, path)
    visible_names = (
        name
        for name in filesystem.list_names(spark, path)
        if not name.startswith(("_", "."))
    )
    is_json = next(visible_names, ".json").lower().endswith(".json")
    return read_json_documents(spark, path) if is_json else read_parquet(spark, path)


def read_json_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON files as ``list_id`` and ``doc``. A missing path returns an empty DataFrame.

    Each file holds one watchlist, whose ID is the file name without its extension. Part files from
    :func:`quotemill.sinks.files.write_watchlists` instead hold one watchlist per line, each with
    its own ID. IDs are cast to long if all are canonical integers, and otherwise remain strings.
    """
    if not filesystem.exists(spark, path):
        return spark.createDataFrame([], "list_id long, doc string")
    warn_of_hidden_files(spark, path)
    file_name = col("_metadata.file_name")
    doc = col("value")
    stem = regexp_replace(file_name, r"\.[^.]*\z", "")
    is_part_file = file_name.rlike(r"\Apart-\d{5,}-")
    whole_files_df = (
        spark.read.text(str(path), wholetext=True)
        .filter(~is_part_file)
        .select(stem, doc)
    )
    json_lines_df = spark.read.text(str(path)).filter(is_part_file)
    documents_df = whole_files_df.union(
        json_lines_df.select(get_json_object(doc, "$.list_id"), doc)
    )
    documents_df = documents_df.toDF("list_id", "doc")
    numeric_id = col("list_id").try_cast("long")
    if documents_df.filter(
        ~numeric_id.cast("string").eqNullSafe(col("list_id"))
    ).isEmpty():
        return documents_df.withColumn("list_id", numeric_id)
    return documents_df


def parse_documents(documents_df: DataFrame) -> DataFrame:
    """Parse each document into an ordered ``tickers`` array and flag malformed ones as ``broken``.

    A null document or a missing ``tickers`` key yields an empty list. A document that isn't exactly
    one JSON object, or whose ``tickers`` isn't an array, is flagged and also yields an empty list.
    Non-string elements are skipped. For duplicate keys, the last value is used.
    """
    # Spark coerces any value to a string and ignores content after the first top-level value.
    # Prefix every string with "$" to distinguish "7" from 7, and detect trailing content by
    # requiring a sentinel object with an unprefixed key immediately after the document.
    prefixed_json = regexp_replace(
        coalesce("doc", lit("{}")), _JSON_STRING_PATTERN, r'"\$$1'
    )
    wrapped_json = concat(lit("["), prefixed_json, lit(',{"end":0}]'))
    parsed_values = from_json(wrapped_json, "array<map<string, string>>", _STRICT_JSON)
    document_map = get("_values", 0)
    sentinel = get("_values", 1)
    is_single_object = (
        (size("_values") == 2)
        & document_map.isNotNull()
        & map_contains_key(sentinel, "end")
    )
    tickers_entries = F.filter(
        map_entries(document_map), lambda entry: entry["key"] == "$tickers"
    )
    tickers_json = try_element_at("_found", lit(-1))["value"]
    elements = when(
        tickers_json.startswith("["), from_json(tickers_json, "array<string>")
    )
    string_elements = F.filter("_elements", lambda element: element.startswith("$"))
    tickers = transform(string_elements, lambda element: substr(element, lit(2)))
    is_valid = array_size("_found").eqNullSafe(0) | col("_elements").isNotNull()
    return (
        documents_df.withColumn("_values", parsed_values)
        .withColumn("_found", when(is_single_object, tickers_entries))
        .withColumn("_elements", elements)
        .select("list_id", "doc", coalesce(tickers, array()), ~is_valid)
        .toDF("list_id", "doc", "tickers", "broken")
    )


def explode_tickers(watchlists_df: DataFrame) -> DataFrame:
    """Explode ``tickers`` into one row per entry, with its 1-based ``position``."""
    return watchlists_df.select(
        "list_id", posexplode("tickers").alias("index", "ticker")
    ).select("list_id", (col("index") + 1).alias("position"), "ticker")
