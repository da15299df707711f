"""DuckDB SQL for stored quotes and statistics."""

from quotemill.plans.inputs_sql import (
    IS_FIRST_LOAD,
    QUOTES_SQL,
    USABLE_QUOTES_SQL,
    YEAR_STATS_SQL,
)

DECODE_QUOTES_SQL = (
    f"SELECT * EXCLUDE (file_name, received_at, line) FROM ({QUOTES_SQL})"
)

LATEST_VERSIONS_SQL = f"""
SELECT * FROM ({USABLE_QUOTES_SQL})
QUALIFY line_id = max(line_id) OVER (PARTITION BY ticker, trade_date, market_type, forward_term)"""

UPSERT_QUOTE_STORE_SQL = f"""
SELECT ticker, trade_date, market_type, forward_term, line_id, close, trades, quantity, turnover
FROM ({LATEST_VERSIONS_SQL})"""

INCREMENTAL_TICKER_STATS_SQL = f"""
SELECT * FROM ({YEAR_STATS_SQL}) JOIN (
    SELECT trade_year, ticker, CASE
        WHEN bool_and({IS_FIRST_LOAD}) THEN 'unchanged'
        WHEN bool_or({IS_FIRST_LOAD}) THEN 'updated'
        ELSE 'inserted' END AS outcome
    FROM ({USABLE_QUOTES_SQL}) GROUP BY ALL
) USING (trade_year, ticker)"""
