"""DuckDB SQL for individual job steps."""

from quotemill.plans import bars_sql, comparisons_sql, ingestion_sql, rankings_sql
from quotemill.plans.inputs_sql import (
    BARS_SQL,
    IS_ACTIVE,
    IS_COMPARABLE,
    IS_LIQUID,
    QUOTES_SQL,
    STATS_2025_SQL,
    USABLE_QUOTES_SQL,
    YEAR_STATS_SQL,
    pct_change_sql,
    parse_finite_number_sql,
    ranking,
    build_stats_sql,
)
from quotemill.plans.watchlists_sql import WATCHLIST_ENTRIES_SQL

PARQUET_LINES_SQL = "SELECT line_id, line FROM quote_lines"

TYPED_BARS_SQL = BARS_SQL

BARS_VIA_PARQUET_SQL = BARS_SQL

BARS_VIA_TEXT_DATES_SQL = f"""
SELECT * REPLACE (strftime(trade_date, '%Y%m%d') AS trade_date) FROM ({BARS_SQL})"""

STATS_VIA_CSV_SQL = YEAR_STATS_SQL

LISTS_VIA_JSON_SQL = WATCHLIST_ENTRIES_SQL

LISTED_TICKERS_SQL = f"""
SELECT list_id, coalesce(list(ticker ORDER BY position) FILTER (ticker IS NOT NULL), []) AS tickers
FROM watchlist_docs LEFT JOIN ({WATCHLIST_ENTRIES_SQL}) USING (list_id) GROUP BY ALL"""

QUOTE_RECORDS_SQL = f"SELECT line_id, line FROM ({QUOTES_SQL})"

FULL_QUOTES_SQL = ingestion_sql.DECODE_QUOTES_SQL

NARROW_QUOTES_SQL = f"""
SELECT line_id, record_type, trade_date, ticker, close, trades, quantity FROM ({QUOTES_SQL})"""

QUOTE_BARS_SQL = f"""
SELECT trade_date, bdi_code, ticker, open, high, low, close, quantity::DOUBLE AS volume
FROM ({QUOTES_SQL})"""

COMPLETE_QUOTES_SQL = (
    f"{NARROW_QUOTES_SQL} WHERE trade_date IS NOT NULL AND close IS NOT NULL"
)

TICKER_STATS_SQL = build_stats_sql("ticker", f"({USABLE_QUOTES_SQL})")

TICKER_RETURNS_SQL = f"SELECT ticker, return_pct FROM ({TICKER_STATS_SQL})"

FINITE_RETURNS_SQL = f"{TICKER_RETURNS_SQL} WHERE isfinite(return_pct)"

RANKED_RETURNS_SQL = f"""
SELECT row_number() OVER (ORDER BY return_pct DESC NULLS LAST, ticker) AS rank, *
FROM ({TICKER_RETURNS_SQL})"""

ACTIVE_STATS_SQL = f"SELECT * FROM ({YEAR_STATS_SQL}) WHERE {IS_ACTIVE}"

LIQUID_STATS_SQL = f"SELECT * FROM ({YEAR_STATS_SQL}) WHERE {IS_LIQUID}"

COMPARABLE_STATS_SQL = f"SELECT * FROM ({YEAR_STATS_SQL}) WHERE {IS_COMPARABLE}"

SCREENED_TOP_SQL = ranking(f"({TICKER_STATS_SQL}) WHERE {IS_LIQUID}")

LABELLED_STATS_SQL = f"""
SELECT ticker, first_price AS first_price_2025, last_price AS last_price_2025,
    days_count AS days_count_2025, total_trades AS total_trades_2025,
    total_volume AS total_volume_2025, return_pct AS return_pct_2025
FROM ({STATS_2025_SQL}) WHERE {IS_COMPARABLE}"""

PERIOD_COMPARISON_SQL = comparisons_sql.YEAR_COMPARISON_SQL

PERIOD_PRESENCE_SQL = (
    f"SELECT ticker, present_in_a, present_in_b FROM ({PERIOD_COMPARISON_SQL})"
)

PERIOD_DELTAS_SQL = f"""
SELECT ticker, delta_return, delta_volume, delta_days FROM ({PERIOD_COMPARISON_SQL})"""

BAR_RETURNS_SQL = bars_sql.build_rounded_returns_sql("ticker")

BEST_BAR_RETURNS_SQL = ranking(f"({BAR_RETURNS_SQL})")

WORST_BAR_RETURNS_SQL = ranking(f"({BAR_RETURNS_SQL})", order="return_pct ASC")

PERIOD_EDGES_SQL = bars_sql.YEAR_EDGES_SQL

CROSS_PERIOD_RETURNS_SQL = bars_sql.EXTREMES_RETURNS_SQL

CROSS_PERIOD_TOP_SQL = ranking(f"({CROSS_PERIOD_RETURNS_SQL})")

BROKER_RETURNS_SQL = rankings_sql.BROKER_RETURNS_SQL

ISSUER_READINGS_SQL = (
    f"SELECT line_id, line[28:39] AS written, issuer_name FROM ({QUOTES_SQL})"
)

TICKER_READINGS_SQL = (
    f"SELECT line_id, line[13:24] AS written, ticker FROM ({QUOTES_SQL})"
)

QUANTITY_READINGS_SQL = (
    f"SELECT line_id, line[153:170] AS written, quantity FROM ({QUOTES_SQL})"
)

CLOSE_READINGS_SQL = (
    f"SELECT line_id, line[109:121] AS written, close FROM ({QUOTES_SQL})"
)

DATE_READINGS_SQL = (
    f"SELECT line_id, line[3:10] AS written, trade_date FROM ({QUOTES_SQL})"
)

RECEIPT_DAYS_SQL = """
SELECT line_id, strftime(make_timestamp(epoch_us(received_at)), '%Y%m%d') AS received_on
FROM quote_lines"""

BROKER_READINGS_SQL = f"""
SELECT row_id, vl_fechamento AS written, {parse_finite_number_sql("vl_fechamento")} AS close
FROM broker_prices"""

INTRADAY_CHANGES_SQL = f"""
SELECT line_id, {pct_change_sql("open", "close")} AS change_pct FROM ({USABLE_QUOTES_SQL})"""
