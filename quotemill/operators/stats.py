"""Compute return and liquidity statistics per ticker and period.

Quotes are first aggregated into *summaries*: the first and last quote, a bitmap of trading days
and two totals. A summary has a fixed size and can be merged with others of the same calendar year,
so batch, incremental and streaming jobs share the same partial aggregate, and even a heavily
skewed ticker shuffles only one row per task.

Quotes are ordered by ``trade_date`` and then ``line_id``, which may be of any orderable type.
Returns use raw prices from all markets, with no adjustment for splits, dividends or quote factors,
and duplicate quotes are counted each time. Filter or deduplicate the input first if needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofyear,
    expr,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    trunc,
)
from pyspark.sql.types import DataType, LongType

from quotemill.functions.aggregates import (
    day_bitmap,
    day_bitmap_count,
    day_bitmap_union,
    total,
    sum_partial_totals,
)
from quotemill.functions.numbers import pct_change

STAT_COLUMNS = (
    "first_price",
    "last_price",
    "days_count",
    "total_trades",
    "total_volume",
    "return_pct",
)
YEAR_KEYS = ("trade_year", "ticker")
MONTH_KEYS = ("month_start", "ticker")

# Bits available for the line id when packed into a long with the day of year. A scalar line id
# uses all of them; a composite one splits them between the file number and the line number.
_LINE_ID_BITS = 54
_BIT_WIDTHS_BY_COMPONENT_COUNT = {1: (_LINE_ID_BITS,), 2: (22, 32)}


def with_trade_year(quotes: DataFrame) -> DataFrame:
    """Add the calendar year of ``trade_date`` as ``trade_year``."""
    return quotes.withColumn("trade_year", F.year("trade_date"))


def drop_incomplete(quotes: DataFrame, price_col: str = "close") -> DataFrame:
    """Drop rows with a missing ticker, trade date or price."""
    return quotes.dropna(subset=["ticker", "trade_date", price_col])


def summarize_quotes(
    quotes: DataFrame, keys: Sequence[str], price_col: str = "close"
) -> DataFrame:
    """Aggregate quotes into summaries by ``keys``. Groups must not span calendar years."""
    quotes = drop_incomplete(quotes, price_col).withColumn(
        "_day", dayofyear("trade_date")
    )
    if not quotes.isStreaming and (
        id_components := _get_line_id_components(quotes.schema["line_id"].dataType)
    ):
        return _summarize_with_hash_aggregate(quotes, keys, price_col, id_components)
    quote = struct(col("_day").alias("day"), "line_id", col(price_col).alias("price"))
    first_last_aggs = F.min(quote).alias("first_quote"), F.max(quote).alias(
        "last_quote"
    )
    return quotes.groupBy(*keys).agg(*first_last_aggs, *_build_activity_aggregates())


@cache
def _build_activity_aggregates() -> tuple[Column, ...]:
    return (
        day_bitmap("_day").alias("days"),
        total("trades").alias("total_trades"),
        total("quantity").alias("total_volume"),
    )


def _get_line_id_components(data_type: DataType) -> list[str]:
    """Return the column paths of a long or two-long struct ``line_id``; empty for other types."""
    if [field.dataType for field in getattr(data_type, "fields", ())] == [
        LongType(),
        LongType(),
    ]:
        return [f"line_id.`{name}`" for name in data_type.names]
    return ["line_id"] if data_type == LongType() else []


def _summarize_with_hash_aggregate(
    quotes: DataFrame, keys: Sequence[str], price_col: str, id_components: Sequence[str]
) -> DataFrame:
    """Summarize quotes using a packed sort key so that Spark can use hash aggregation.

    Comparing structs forces Spark to sort every quote, so the day and line id are packed into one
    long. High bits of ``line_id`` that don't fit are added to the grouping key, and the small
    intermediate result is then merged by ``keys``.
    """
    sort_key_sql, high_bits = "bigint(_day)", []
    for component, bit_width in zip(
        id_components, _BIT_WIDTHS_BY_COMPONENT_COUNT[len(id_components)]
    ):
        sort_key_sql = f"shiftleft({sort_key_sql}, {bit_width}) | ({component} & {2**bit_width - 1})"
        high_bits.append(shiftright(component, bit_width))

    def build_quote_agg(agg_func: str) -> Column:
        line_id_sql = ", ".join(
            f"{agg_func}_by({component}, _place)" for component in id_components
        )
        return expr(f"""struct(
            int(shiftright({agg_func}(_place), {_LINE_ID_BITS})) AS day,
            cast(({line_id_sql}) AS {quotes.schema["line_id"].dataType.simpleString()}) AS line_id,
            {agg_func}_by(_price, _place) AS price)""")

    first_last_aggs = build_quote_agg("min").alias("first_quote"), build_quote_agg(
        "max"
    ).alias("last_quote")
    partial_summaries = (
        quotes.withColumns({"_place": expr(sort_key_sql), "_price": col(price_col)})
        .groupBy(*keys, *high_bits)
        .agg(*first_last_aggs, *_build_activity_aggregates())
    )
    return merge_summaries(partial_summaries, keys)


def merge_summaries(
    summaries: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge summaries by ``keys``, computing any ``extra_aggs`` in the same aggregation."""
    return summaries.groupBy(*keys).agg(
        F.min("first_quote").alias("first_quote"),
        F.max("last_quote").alias("last_quote"),
        day_bitmap_union("days").alias("days"),
        sum_partial_totals("total_trades").alias("total_trades"),
        sum_partial_totals("total_volume").alias("total_volume"),
        *extra_aggs,
    )


@cache
def statistics() -> tuple[Column, ...]:
    """Return the expressions that derive ``STAT_COLUMNS`` from a summary row."""
    first_price = col("first_quote.price")
    last_price = col("last_quote.price")
    return (
        first_price.alias("first_price"),
        last_price.alias("last_price"),
        day_bitmap_count("days").alias("days_count"),
        col("total_trades"),
        col("total_volume"),
        pct_change(first_price, last_price).alias("return_pct"),
    )


def compute_period_stats(
    quotes: DataFrame, keys: Sequence[str], price_col: str = "close"
) -> DataFrame:
    """Compute ``STAT_COLUMNS`` grouped by ``keys``. Groups must not span calendar years."""
    return summarize_quotes(quotes, keys, price_col).select(*keys, *statistics())


def compute_yearly_stats(quotes: DataFrame, price_col: str = "close") -> DataFrame:
    """Compute ``STAT_COLUMNS`` per ``trade_year`` and ticker."""
    return compute_period_stats(with_trade_year(quotes), YEAR_KEYS, price_col)


def compute_monthly_stats(quotes: DataFrame) -> DataFrame:
    """Compute ``STAT_COLUMNS`` per calendar month (``month_start``) and ticker."""
    month_start = trunc("trade_date", "month")
    return compute_period_stats(
        quotes.withColumn("month_start", month_start), MONTH_KEYS
    )


def compute_ticker_stats(quotes: DataFrame, price_col: str = "close") -> DataFrame:
    """Compute ``STAT_COLUMNS`` per ticker over the whole input, which may span multiple years."""
    first_price = min_by("first_price", "trade_year")
    last_price = max_by("last_price", "trade_year")
    return (
        compute_yearly_stats(quotes, price_col)
        .groupBy("ticker")
        .agg(
            first_price.alias("first_price"),
            last_price.alias("last_price"),
            F.sum("days_count").alias("days_count"),
            sum_partial_totals("total_trades").alias("total_trades"),
            sum_partial_totals("total_volume").alias("total_volume"),
            pct_change(first_price, last_price).alias("return_pct"),
        )
    )


def compute_stats_for_year(quotes: DataFrame, year: int | None) -> DataFrame:
    """Compute ``STAT_COLUMNS`` per ticker for ``year``, or for all years if it is None."""
    if year is None:
        return compute_ticker_stats(quotes)
    return compute_period_stats(quotes.filter(F.year("trade_date") == year), ["ticker"])


def compute_yearly_returns_by_field(
    quotes: DataFrame, price_fields: Sequence[str]
) -> DataFrame:
    """Compute the yearly first and last price, day count and return per price field in one pass."""
    prices = (
        with_trade_year(quotes)
        .unpivot(
            [*YEAR_KEYS, "trade_date", "line_id"],
            list(price_fields),
            "price_field",
            "price",
        )
        .withColumns({"trades": lit(0), "quantity": lit(0)})
    )
    stats = compute_period_stats(prices, [*YEAR_KEYS, "price_field"], "price")
    return stats.drop("total_trades", "total_volume")


def get_first_and_last_quotes(
    quotes: DataFrame, keys: Sequence[str], price_col: str = "close"
) -> DataFrame:
    """Return each group's first and last quote (date, line id and price) over any date range."""
    quote = struct("trade_date", "line_id", col(price_col).alias("price"))
    return (
        drop_incomplete(quotes, price_col)
        .groupBy(*keys)
        .agg(F.min(quote).alias("first_quote"), F.max(quote).alias("last_quote"))
    )


def build_date_range_and_return_columns() -> list[Column]:
    """Build the date range and return columns for :func:`get_first_and_last_quotes` output."""
    return [
        col("first_quote.trade_date").alias("first_date"),
        col("last_quote.trade_date").alias("last_date"),
        pct_change(col("first_quote.price"), col("last_quote.price")).alias(
            "return_pct"
        ),
    ]


def compute_ticker_returns(quotes: DataFrame, price_col: str = "close") -> DataFrame:
    """Compute each ticker's percent change from its first to its last price."""
    zero_activity_quotes = quotes.withColumns({"trades": lit(0), "quantity": lit(0)})
    return compute_ticker_stats(zero_activity_quotes, price_col).select(
        "ticker", "return_pct"
    )
