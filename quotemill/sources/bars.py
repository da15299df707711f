"""Daily bars: open, high, low, close and volume per ticker and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_csv, get, split, trim, when
from pyspark.sql.types import IntegralType, StringType

from quotemill import filesystem
from quotemill.functions.dates import parse_date
from quotemill.functions.numbers import implied_decimal, parse_number
from quotemill.functions.text import null_if_empty
from quotemill.layout import BAR_PRICES
from quotemill.sources.landing import warn_of_hidden_files
from quotemill.sources.tables import read_parquet

# Maps the columns of stored bar tables and CSV files, in file order, to their internal names.
STORED_BAR_COLUMNS = {
    "data": "trade_date",
    "bdi": "bdi_code",
    "ticker": "ticker",
    "abertura": "open",
    "maxima": "high",
    "minima": "low",
    "preco_fechamento": "close",
    "volume": "volume",
}
BAR_CSV_HEADER = ",".join(STORED_BAR_COLUMNS)


def read_bars(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    """Read a stored table of bars. ``yyyyMMdd`` dates are parsed; invalid ones become null.

    If ``year`` is given, the scan prunes partitions and row groups from other years.
    """
    bars = read_parquet(spark, path).withColumnsRenamed(STORED_BAR_COLUMNS)
    if missing := [
        name for name in ("trade_date", "ticker", "close") if name not in bars.columns
    ]:
        raise ValueError(f"{path} is no table of bars: it lacks {missing}")
    date = col("trade_date")
    needs_parsing = isinstance(
        bars.schema["trade_date"].dataType, (StringType, IntegralType)
    )
    if year is not None:
        in_year = (
            date.cast("string").startswith(f"{year:04d}")
            if needs_parsing
            else F.year(date) == year
        )
        bars = bars.filter(in_year)
        if "trade_year" in bars.columns:
            bars = bars.filter(col("trade_year") == year)
    parsed_date = (
        parse_date(date.cast("string")) if needs_parsing else date.cast("date")
    )
    return bars.withColumn("trade_date", parsed_date)


def rename_to_stored_columns(bars: DataFrame) -> DataFrame:
    """Rename bar columns from their internal names to their stored names."""
    return bars.withColumnsRenamed(
        {name: stored for stored, name in STORED_BAR_COLUMNS.items()}
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 CSV files into a DataFrame with one row per line."""
    warn_of_hidden_files(spark, path)
    return spark.read.text(
        filesystem.require_path(spark, path), recursiveFileLookup=True
    ).toDF("line")


def parse_bar_csv(lines: DataFrame) -> DataFrame:
    """Parse CSV lines with prices in cents into typed bars, keeping invalid fields as nulls."""
    line = col("line")
    names = list(STORED_BAR_COLUMNS.values())
    schema = ", ".join(f"{name} string" for name in names)
    # The CSV parser is several times slower than a split, and only lines with quotes need it.
    records = lines.filter((trim(line) != "") & (line != BAR_CSV_HEADER)).select(
        when(line.contains('"'), from_csv(line, schema, {"escape": '"'})).alias(
            "quoted"
        ),
        when(~line.contains('"'), split(line, ",")).alias("plain"),
    )
    fields = [
        null_if_empty(coalesce(get("plain", index), col("quoted")[name])).alias(name)
        for index, name in enumerate(names)
    ]
    prices = [
        implied_decimal(parse_number(col(name))).alias(name) for name in BAR_PRICES
    ]
    return records.select(*fields).select(
        parse_date(col("trade_date")).alias("trade_date"),
        "bdi_code",
        "ticker",
        *prices,
        parse_number(col("volume")).alias("volume"),
    )
