"""Point-in-time queries: as-of price lookups and snapshots for historical rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    last_day,
    lit,
    make_date,
    max_by,
    month,
    sequence,
    when,
)

from quotemill.functions.dates import utc_date
from quotemill.functions.numbers import pct_change
from quotemill.operators.joins import lookup_join
from quotemill.operators.stats import (
    get_first_and_last_quotes,
    merge_summaries,
    build_date_range_and_return_columns,
    statistics,
    summarize_quotes,
)
from quotemill.workspace import checkpoint


def closes_as_of(quotes: DataFrame, lookups: DataFrame, key: str) -> DataFrame:
    """Look up closes for the distinct pairs of ``key`` and ``as_of`` date in ``lookups``.

    ``known_date`` and ``known_close`` come from the key's last quote on or before the date, and
    ``latest_close`` is its latest close overall. Both inputs are deduplicated to one row per key
    and day, then unioned and forward-filled to avoid a range join against the quote history.
    """
    closes = quotes.groupBy(key, col("trade_date").alias("as_of")).agg(
        max_by("close", "line_id").alias("close")
    )
    timeline = closes.unionByName(
        lookups.select(key, "as_of").distinct(), allowMissingColumns=True
    )
    running_window = Window.partitionBy(key).orderBy("as_of")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    quote_date = when(col("close").isNotNull(), col("as_of"))
    as_of_cols = {
        "known_date": F.max(quote_date).over(running_window),
        "known_close": F.last("close", ignorenulls=True).over(running_window),
        "latest_close": F.last("close", ignorenulls=True).over(full_window),
    }
    return timeline.withColumns(as_of_cols).filter(col("close").isNull()).drop("close")


def option_underlying_returns(
    option_quotes: DataFrame, cash_quotes: DataFrame
) -> DataFrame:
    """Compute same-period returns for each option and its cash underlying, joined on ISIN."""
    keys = ["ticker", "isin", "expiry"]
    options = checkpoint(
        get_first_and_last_quotes(option_quotes, keys).select(
            *keys, *build_date_range_and_return_columns()
        )
    )
    lookups = options.select(
        "isin", explode(array("first_date", "last_date")).alias("as_of")
    )
    closes = checkpoint(
        closes_as_of(cash_quotes.filter(col("isin") != ""), lookups, "isin")
    )
    enriched = options
    for boundary in ("first", "last"):
        date = col("as_of").alias(f"{boundary}_date")
        prices = closes.select(
            "isin", date, col("known_close").alias(f"underlying_{boundary}")
        )
        enriched = lookup_join(enriched, prices, ["isin", f"{boundary}_date"], "left")
    first = col("underlying_first")
    last = col("underlying_last")
    underlying_return = pct_change(first, last).alias("underlying_return_pct")
    return enriched.select(*options.columns, first, last, underlying_return)


def year_to_date_stats(quotes: DataFrame, year: int) -> DataFrame:
    """Compute ticker statistics at each month end (``as_of``) from the quotes received by then.

    Quotes are pre-aggregated once, by the month in which they became available. Only these partial
    aggregates, at most twelve per ticker, are exploded across the following months.
    """
    available_date = greatest("trade_date", utc_date(col("received_at")))
    year_quotes = quotes.filter(
        (F.year("trade_date") == year) & (F.year(available_date) == year)
    )
    exploded = (
        summarize_quotes(
            year_quotes.withColumn("month", month(available_date)), ["ticker", "month"]
        )
        .repartition("ticker")
        .withColumn("month", explode(sequence("month", lit(12))))
    )
    as_of = last_day(make_date(lit(year), "month", lit(1))).alias("as_of")
    return merge_summaries(exploded, ["ticker", "month"]).select(
        as_of, "ticker", *statistics()
    )
