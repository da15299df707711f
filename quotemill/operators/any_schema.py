"""Compute returns from price tables of any schema, inferring column roles from their names."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    get,
    lit,
    lower,
    struct,
    transform,
    when,
)
from pyspark.sql.types import NumericType

from quotemill.functions.numbers import finite, parse_number, pct_change
from quotemill.functions.text import quoted_col

# Recognised column names for each role, in priority order.
COLUMN_ALIASES = {
    "ticker": ("ticker", "codneg", "papel", "codigo", "ativo"),
    "price": (
        "close",
        "fechamento",
        "preco_fechamento",
        "preco",
        "last",
        "vl_fechamento",
        "fech",
    ),
    "date": ("date", "data", "dt", "timestamp"),
}


class PriceColumns(NamedTuple):
    """Names of a table's ticker, price and optional date columns."""

    ticker: str
    price: str
    date: str | None


def role_index(col_names: Column, role: str) -> Column:
    """Return the 0-based index of the column for ``role`` in an array of names, or null if absent.

    Matching is case-insensitive and picks the last occurrence of the highest-priority alias.
    Without an exact match, it falls back to the first substring match, which can give false
    positives: ``dt`` matches ``width``.
    """
    aliases = COLUMN_ALIASES[role]

    def score_match(name: Column, index: Column) -> Column:
        alias_rank = array_position(lit(list(aliases)), name)
        exact = array(lit(1), -alias_rank, index, index)
        partial = array(lit(0), lit(0), -index, index)
        return when(alias_rank > 0, exact).when(name.rlike("|".join(aliases)), partial)

    best = array_max(
        transform(transform(col_names, lambda name: lower(name)), score_match)
    )
    return get(best, 3).cast("int")


def find_price_columns(
    df: DataFrame,
    ticker: str | None = None,
    price: str | None = None,
    date: str | None = None,
) -> PriceColumns:
    """Infer any columns not given explicitly from the schema, without reading the data."""
    col_names = lit(df.columns)
    match_exprs = [
        get(col_names, role_index(col_names, role)) for role in COLUMN_ALIASES
    ]
    matches = df.sparkSession.range(1, numPartitions=1).select(*match_exprs).first()
    columns = PriceColumns(
        *(
            explicit or inferred
            for explicit, inferred in zip((ticker, price, date), matches)
        )
    )
    for role, name in columns._asdict().items():
        if name not in df.columns and (name is not None or role != "date"):
            raise ValueError(
                f"No {role} column found among {df.columns}; name one of them"
            )
    return columns


def ordered_returns(prices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``price_count`` and ``return_pct`` per group from ``price``, ordered by ``place``.

    Null prices are skipped. A group without prices keeps its row, with a null return.
    """
    sortable_price = when(col("price").isNotNull(), struct("place", "price"))
    return_pct = pct_change(
        F.min(sortable_price)["price"], F.max(sortable_price)["price"]
    )
    return prices.groupBy(*keys).agg(
        count("price").alias("price_count"), finite(return_pct).alias("return_pct")
    )


def table_returns(df: DataFrame, columns: PriceColumns, order_column: str) -> DataFrame:
    """Compute each ticker's return, ordering by raw date (nulls last), then ``order_column``."""
    price = quoted_col(columns.price)
    if isinstance(df.schema[columns.price].dataType, NumericType):
        price = finite(price.cast("double"))
    else:
        price = parse_number(price.cast("string"))
    sort_keys = [quoted_col(order_column).alias("source_order")]
    if columns.date is not None:
        date = quoted_col(columns.date)
        sort_keys = [date.isNull().alias("undated"), date.alias("day"), *sort_keys]
    ticker = quoted_col(columns.ticker)
    prices = df.filter(ticker.isNotNull()).select(
        ticker.cast("string").alias("ticker"),
        price.alias("price"),
        struct(*sort_keys).alias("place"),
    )
    return ordered_returns(prices, ["ticker"]).drop("price_count")
