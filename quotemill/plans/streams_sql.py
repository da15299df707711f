"""DuckDB SQL for the final state of each stream, computed in one batch."""

from quotemill.plans.inputs_sql import (
    IS_LIQUID,
    RECEIVED_ON,
    USABLE_QUOTES_SQL,
    YEAR_STATS_SQL,
    ranking,
)
from quotemill.plans.series_sql import TOTAL_AGGREGATES
from quotemill.plans.watchlists_sql import HOLDINGS_SQL, UPPER_TICKER

STREAM_TICKER_STATS_SQL = YEAR_STATS_SQL

STREAM_SCREENED_TOP_SQL = ranking(f"({YEAR_STATS_SQL}) WHERE {IS_LIQUID}", "trade_year")

STREAM_DISTINCT_QUOTES_SQL = f"""
SELECT DISTINCT line, trade_date, ticker, close FROM ({USABLE_QUOTES_SQL})"""

STREAM_DAILY_MARKET_TOTALS_SQL = f"""
SELECT trade_date, market_type, count(*) AS quote_count,
    count(*) FILTER ({RECEIVED_ON} > trade_date) AS late_count, {TOTAL_AGGREGATES}
FROM ({USABLE_QUOTES_SQL}) GROUP BY ALL"""

STREAM_WATCHLIST_MEMBERSHIP_SQL = f"""
SELECT list_id, {UPPER_TICKER} AS ticker,
    last(verb ORDER BY requested_at, request_id) = 'add' AS watched,
    last(request_id ORDER BY requested_at, request_id) AS last_request_id,
    max(requested_at) AS last_requested_at, count(DISTINCT request_id) AS request_count
FROM watchlist_requests WHERE verb IN ('add', 'remove') AND ticker IS NOT NULL GROUP BY ALL"""

STREAM_WATCHLIST_ALERTS_SQL = f"""
SELECT list_id, ticker, count(DISTINCT trade_date) AS alert_days,
    min(trade_date) AS first_alert_date, max(trade_date) AS last_alert_date
FROM ({HOLDINGS_SQL}) JOIN ({USABLE_QUOTES_SQL}) USING (ticker)
WHERE open > 0 AND close > 0
    AND abs(round(close * 100) - round(open * 100)) * 10 >= round(open * 100)
GROUP BY ALL"""
