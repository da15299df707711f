"""Track instruments across ticker and ISIN changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, max_by, when

from quotemill.operators.joins import lookup_join
from quotemill.operators.stats import (
    get_first_and_last_quotes,
    build_date_range_and_return_columns,
)
from quotemill.workspace import checkpoint


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node of an undirected graph with the minimum node in its connected component.

    ``input_edges`` has two columns of node IDs. The result has ``node`` and ``root`` for every
    non-root node. Implements the alternating algorithm from Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). Each iteration roughly halves the longest path, without
    increasing the edge count or collecting a node's neighbours in a single task.
    """
    endpoints = greatest(*input_edges.columns).alias("node"), least(
        *input_edges.columns
    ).alias("other")
    edges = checkpoint(
        input_edges.select(*endpoints).filter(col("node") != col("other")).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    nodes = _symmetrize_edges(edges).groupBy("node")
    degrees = nodes.agg(F.min("other").alias("lowest"), count("*").alias("degree"))
    return degrees.filter((col("lowest") < col("node")) & (col("degree") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("other")).toDF("other", "lowest")
    joined = lookup_join(edges, min_neighbours, ["other"], "left")
    return joined.select("node", coalesce("lowest", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    source = when(col("other") == col("lowest"), col("node")).otherwise(col("other"))
    new_edges = lookup_join(edges, min_neighbours, ["node"]).select(source, "lowest")
    return new_edges.toDF("node", "other").distinct()


def _build_lineages(cash_quotes: DataFrame) -> DataFrame:
    """Return each ticker with its lineage's ID, size, first and last quotes and ``current`` ticker.

    Tickers that ever shared an ISIN, directly or transitively, belong to the same lineage. A
    lineage is identified by its minimum ticker.
    """
    ticker_isins = checkpoint(
        get_first_and_last_quotes(
            cash_quotes.filter(col("ticker") != ""), ["ticker", "isin"]
        )
    )
    # Linking an ISIN's tickers to one hub gives the same components as linking every pair.
    with_isin = ticker_isins.filter(col("isin") != "")
    hubs = with_isin.groupBy("isin").agg(F.min("ticker").alias("hub"))
    roots = connected_components(
        lookup_join(with_isin, hubs, ["isin"]).select("ticker", "hub")
    )

    first_last_aggs = F.min("first_quote").alias("first_quote"), F.max(
        "last_quote"
    ).alias("last_quote")
    tickers = (
        ticker_isins.groupBy("ticker")
        .agg(*first_last_aggs)
        .join(roots.withColumnRenamed("node", "ticker"), "ticker", "left")
        .withColumn("lineage", coalesce("root", "ticker"))
    )
    current_ticker = max_by("ticker", "last_quote").alias("current")
    lineages = tickers.groupBy("lineage").agg(
        count("*").alias("ticker_count"), current_ticker, *first_last_aggs
    )
    return lookup_join(tickers.select("ticker", "lineage"), lineages, ["lineage"])


def lineage_returns(cash_quotes: DataFrame) -> DataFrame:
    """Compute each ticker's lineage, with the date range and return of the whole lineage."""
    return _build_lineages(cash_quotes).select(
        "ticker", "lineage", "ticker_count", *build_date_range_and_return_columns()
    )


def current_tickers(cash_quotes: DataFrame) -> DataFrame:
    """Map each superseded ``ticker`` to the ``current`` (last quoted) ticker in its lineage."""
    return (
        _build_lineages(cash_quotes)
        .select("ticker", "current")
        .filter("ticker != current")
    )
