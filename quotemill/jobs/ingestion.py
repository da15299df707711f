"""Jobs that ingest quote files as raw lines and decode raw lines into typed quotes."""

from __future__ import annotations

from pyspark.sql import Observation, SparkSession
from pyspark.sql.functions import col, count, count_if

from quotemill.filesystem import join
from quotemill.jobs import Result, job
from quotemill.jobs.outputs import read_quote_lines, report_metrics
from quotemill.jobs.rankings import yearly_top_returns
from quotemill.operators import decode
from quotemill.operators.quality import classify_line
from quotemill.operators.screens import LIQUID
from quotemill.operators.stats import with_trade_year
from quotemill.sinks.files import write_parquet
from quotemill.sources.landing import read_landing
from quotemill.sources.lines import read_parquet_lines
from quotemill.sources.quote_files import file_kind

_VALID_VERDICTS = ("header", "trailer", "accepted")


@job
def files_to_lines(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    only_archives: bool = False,
    packed: bool = False,
) -> Result:
    """Convert ZIP, Parquet and text quote files to one Parquet table of numbered raw ``lines``."""
    files = read_landing(spark, input_path, packed)
    if only_archives:
        files = files.filter(file_kind() == "zip")
    return Result(
        write_parquet(read_quote_lines(files, output_dir), join(output_dir, "lines"))
    )


@job
def archives_to_top_returns(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    min_first_price: float = LIQUID.min_first_price,
    min_days: int = LIQUID.min_days,
    min_volume: float = LIQUID.min_volume,
    top_n: int = 10,
    packed: bool = False,
) -> Result:
    """Convert quote archives to raw ``lines``, then rank each year's liquid tickers by return.

    To rerun only the ranking, run :func:`yearly_top_returns` on the ``lines`` directory.
    """
    files_to_lines(spark, input_path, output_dir, only_archives=True, packed=packed)
    thresholds = {
        "min_first_price": min_first_price,
        "min_days": min_days,
        "min_volume": min_volume,
    }
    return yearly_top_returns(
        spark, join(output_dir, "lines"), output_dir, top_n=top_n, **thresholds
    )


@job
def decode_quotes(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    line_column: str | None = None,
    strict_dates: bool = False,
) -> Result:
    """Decode a raw-line Parquet table into typed ``quotes``, partitioned by trade year."""
    lines = read_parquet_lines(spark, input_path, line_column).select("line_id", "line")
    quotes = with_trade_year(
        decode.decode_quotes(lines, strict_dates=strict_dates).drop("line")
    )
    stored_quotes = write_parquet(quotes, join(output_dir, "quotes"), ["trade_year"])
    return Result(stored_quotes.drop("trade_year"))


@job
def quarantine_bad_lines(
    spark: SparkSession, input_path: str, output_dir: str
) -> Result:
    """Split raw lines into ``accepted`` quotes and a ``quarantine`` table, and write ``counts``."""
    lines = read_parquet_lines(spark, input_path)
    source_cols = [name for name in ("line_id", "file_name") if name in lines.columns]
    classified = lines.withColumn("reason", classify_line(col("line")))
    reason = col("reason")
    is_invalid = ~reason.isin(*_VALID_VERDICTS)

    # Collect the counts during the quarantine write to avoid an extra scan.
    observation = Observation()
    counts = [count_if(reason == status).alias(status) for status in _VALID_VERDICTS]
    counts += [count_if(is_invalid).alias("bad"), count("*").alias("lines")]
    invalid = (
        classified.observe(observation, *counts)
        .filter(is_invalid)
        .select(*source_cols, "reason", "line")
    )
    quarantine = write_parquet(invalid, join(output_dir, "quarantine"))

    accepted = decode.decode_quotes(
        classified.filter(reason == "accepted").select(*source_cols, "line")
    )
    write_parquet(accepted.drop("line"), join(output_dir, "accepted"))
    report_metrics(spark, observation.get, join(output_dir, "counts"))
    return Result(quarantine)
