"""Individual job steps, exposed for inspecting intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemill.filesystem import join
from quotemill.functions import dates, numbers, text
from quotemill.layout import FIELDS
from quotemill.operators import (
    any_schema,
    bars,
    compare,
    decode,
    ranking,
    reports,
    screens,
    stats,
)
from quotemill.plans import inputs
from quotemill.plans.inputs import PREVIOUS_YEAR, YEAR
from quotemill.sinks import files
from quotemill.sources.quote_files import file_kind, file_lines
from quotemill.sources.tables import read_table
from quotemill.sources.watchlists import (
    explode_tickers,
    parse_documents,
    read_documents,
)
from quotemill.workspace import get_output_folder

_NARROW_FIELDS = ("record_type", *decode.CORE_FIELDS, *decode.ACTIVITY_FIELDS)


def zip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract numbered lines from the text member of each quote ZIP archive."""
    return file_lines(
        read_table(spark, data_dir, "quote_files").filter(file_kind() == "zip")
    )


def parquet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw lines from the Parquet table, with ``line_id`` giving their source order."""
    return inputs.lines(spark, data_dir).select("line_id", "line")


def typed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored bars with canonical column names and parsed dates."""
    return inputs.bars(spark, data_dir)


def bars_via_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the typed bars through Parquet."""
    path = join(get_output_folder(spark, "typed-bars"), "bars")
    return files.write_parquet(inputs.bars(spark, data_dir), path)


def bars_via_text_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the typed bars through Parquet with dates formatted as strings."""
    path = join(get_output_folder(spark, "text-bars"), "bars")
    return files.write_parquet(
        files.with_text_dates(inputs.bars(spark, data_dir)), path
    )


def stats_via_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all yearly statistics through CSV with a header."""
    stats_df = inputs.stats(spark, data_dir)
    path = join(get_output_folder(spark, "csv-stats"), "stats")
    files.write_csv(stats_df, path)
    return spark.read.csv(path, stats_df.schema, header=True, escape='"').fillna(
        "", ["ticker"]
    )


def report_via_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the ranking report through a UTF-8 text file."""
    path = join(get_output_folder(spark, "text-report"), "report")
    files.write_reports(ranking_report(spark, data_dir), path)
    return spark.read.text(path, wholetext=True).toDF("text")


def lists_via_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all watchlists through JSON files and return their entries."""
    watchlists = inputs.lists(spark, data_dir)
    path = join(get_output_folder(spark, "json-lists"), "lists")
    files.write_watchlists(watchlists, path)
    return explode_tickers(parse_documents(read_documents(spark, path)))


def listed_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist with its tickers in insertion order."""
    return inputs.lists(spark, data_dir).select("list_id", "tickers")


def quote_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw lines to quote records."""
    return decode.filter_quote_records(parquet_lines(spark, data_dir))


def full_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all 26 fields of each quote."""
    return decode.decode_quotes(parquet_lines(spark, data_dir)).drop("line")


def narrow_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode only the six quote fields required for ticker statistics."""
    return decode.decode_quotes(parquet_lines(spark, data_dir), _NARROW_FIELDS).drop(
        "line"
    )


def quote_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each quote into an OHLCV bar."""
    return bars.decode_bars(parquet_lines(spark, data_dir))


def complete_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the narrow quotes, dropping rows missing a ticker, date or close."""
    return stats.drop_incomplete(narrow_quotes(spark, data_dir))


def ticker_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six per-ticker statistics over the full history."""
    return stats.compute_ticker_stats(inputs.quotes(spark, data_dir))


def ticker_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's return over the full history."""
    return stats.compute_ticker_returns(
        inputs.quotes(spark, data_dir, decode.CORE_FIELDS)
    )


def finite_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter ticker returns to finite values."""
    return screens.drop_non_finite(ticker_returns(spark, data_dir))


def ranked_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tickers by full-history return, highest first."""
    return ranking.rank_all(ticker_returns(spark, data_dir))


def active_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter yearly statistics with the ``ACTIVE`` screen."""
    return screens.ACTIVE.apply(inputs.stats(spark, data_dir))


def liquid_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter yearly statistics with the ``LIQUID`` screen."""
    return screens.LIQUID.apply(inputs.stats(spark, data_dir))


def comparable_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter yearly statistics with the ``COMPARABLE`` screen."""
    return screens.COMPARABLE.apply(inputs.stats(spark, data_dir))


def screened_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top ten liquid tickers by full-history return."""
    return screens.screened_top(ticker_stats(spark, data_dir), screens.LIQUID)


def ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the report for the top ten liquid tickers by full-history return."""
    return reports.render_ranking_report(screened_top(spark, data_dir), screens.LIQUID)


def _load_comparable_stats(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    return screens.COMPARABLE.apply(inputs.load_stats_for_year(spark, data_dir, year))


def labelled_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comparable statistics for ``YEAR``, with the year as a column suffix."""
    return compare.suffix_stat_columns(
        _load_comparable_stats(spark, data_dir, YEAR), str(YEAR)
    )


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two years' screened statistics on ticker."""
    previous_stats, current_stats = (
        _load_comparable_stats(spark, data_dir, year) for year in (PREVIOUS_YEAR, YEAR)
    )
    return compare.compare_periods(previous_stats, current_stats)


def period_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each ticker passes the screen in each of the two years."""
    return period_comparison(spark, data_dir).select(
        "ticker", *compare.presence_flags()
    )


def period_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's year-over-year change in return, volume and trading days."""
    return period_comparison(spark, data_dir).select("ticker", *compare.delta_columns())


def comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the report for the top twenty year-over-year movers."""
    movers = compare.top_movers(period_comparison(spark, data_dir))
    return reports.render_comparison_report(movers, str(PREVIOUS_YEAR), str(YEAR))


def bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's rounded return over all usable stored bars."""
    return bars.rounded_returns(bars.usable_bars(inputs.bars(spark, data_dir)))


def best_bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ten highest rounded returns over all usable stored bars."""
    return ranking.top(bar_returns(spark, data_dir), 10)


def worst_bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ten lowest rounded returns over all usable stored bars."""
    return ranking.top(bar_returns(spark, data_dir), 10, descending=False)


def period_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's last and highest close in one year, and first and lowest in the next."""
    return bars.period_boundaries(*inputs.load_bars_for_both_years(spark, data_dir))


def cross_period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's return from one year's highest close to the next year's lowest."""
    return bars.cross_period_returns(*inputs.load_bars_for_both_years(spark, data_dir))


def cross_period_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top ten returns from one year's highest close to the next year's lowest."""
    return ranking.top(cross_period_returns(spark, data_dir), 10)


def broker_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's return from the broker price table, detecting columns by name."""
    broker_prices = read_table(spark, data_dir, "broker_prices")
    return any_schema.table_returns(
        broker_prices, any_schema.find_price_columns(broker_prices), "row_id"
    )


def _extract_raw_field(field_name: str) -> Column:
    return col("line").substr(FIELDS[field_name].start, FIELDS[field_name].width)


def _select_raw_and_parsed(
    spark: SparkSession, data_dir: str, field_name: str, parsed: Column
) -> DataFrame:
    records = quote_records(spark, data_dir)
    return records.select(
        "line_id",
        _extract_raw_field(field_name).alias("written"),
        parsed.alias(field_name),
    )


def issuer_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's raw and trimmed issuer name."""
    field = FIELDS["issuer_name"]
    trimmed = text.slice_trim(col("line"), field.start, field.end)
    return _select_raw_and_parsed(spark, data_dir, field.name, trimmed)


def ticker_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's ticker before and after removing whitespace."""
    return _select_raw_and_parsed(
        spark, data_dir, "ticker", text.normalize_ticker(_extract_raw_field("ticker"))
    )


def quantity_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's raw quantity and the integer parsed from its digits."""
    return _select_raw_and_parsed(
        spark,
        data_dir,
        "quantity",
        numbers.digits_to_long(_extract_raw_field("quantity")),
    )


def close_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's raw close and its value with the implied decimal point applied."""
    close = numbers.implied_decimal(numbers.digits_to_long(_extract_raw_field("close")))
    return _select_raw_and_parsed(spark, data_dir, "close", close)


def date_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's raw and parsed trade date."""
    return _select_raw_and_parsed(
        spark,
        data_dir,
        "trade_date",
        dates.parse_date(_extract_raw_field("trade_date")),
    )


def receipt_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC date each line was received, in the quote file date format."""
    received_on = dates.format_date(dates.utc_date(col("received_at")))
    return inputs.lines(spark, data_dir).select(
        "line_id", received_on.alias("received_on")
    )


def broker_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw close in the broker price table and its numeric value, if parseable."""
    raw_close = col("vl_fechamento")
    return read_table(spark, data_dir, "broker_prices").select(
        "row_id",
        raw_close.alias("written"),
        numbers.parse_number(raw_close).alias("close"),
    )


def intraday_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open-to-close percentage change for each usable quote."""
    change_pct = numbers.pct_change(col("open"), col("close"))
    return inputs.quotes(spark, data_dir, ["open"]).select(
        "line_id", change_pct.alias("change_pct")
    )
