"""Read valid quotes from Parquet tables of either raw lines or previously decoded quotes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from quotemill.operators.decode import (
    ACTIVITY_FIELDS,
    CORE_FIELDS,
    is_usable,
    usable_quotes,
)
from quotemill.sources.lines import (
    ensure_line_id,
    select_raw_lines,
    with_compact_line_id,
)
from quotemill.sources.tables import read_parquet


def read_valid_quotes(
    spark: SparkSession,
    path: str,
    fields: Sequence[str] = ACTIVITY_FIELDS,
    years: Sequence[int] = (),
    line_column: str | None = None,
) -> DataFrame:
    """Read quotes that have a trade date and a closing price, filtered to ``years`` if given.

    The result includes at least ``fields``. A decoded table is much cheaper to read, because only
    the required columns and years are scanned.
    """
    source_df = read_parquet(spark, path)
    if line_column is not None or not {*CORE_FIELDS, *fields} <= set(source_df.columns):
        return usable_quotes(
            with_compact_line_id(select_raw_lines(source_df, line_column)),
            fields,
            years,
        )
    quotes_df = ensure_line_id(source_df).filter(is_usable())
    if not years:
        return quotes_df
    trade_year = (
        col("trade_year") if "trade_year" in source_df.columns else year("trade_date")
    )
    return quotes_df.filter(trade_year.isin(*years))
