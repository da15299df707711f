"""DuckDB SQL for watchlists and their returns."""

from quotemill.plans.comparisons_sql import YEAR_COMPARISON_SQL
from quotemill.plans.inputs_sql import (
    COMPARISON_LINE,
    IS_LIQUID,
    RANKING_LINE,
    STATS_2025_SQL,
    YEAR_STATS_SQL,
    pct_change_sql,
    ranking,
)
from quotemill.plans.series_sql import DAILY_RETURNS_SQL

# DuckDB's upper() maps characters one-to-one, but full Unicode casing expands the sharp s to "SS".
UPPER_TICKER = "upper(replace(ticker, 'ß', 'ss'))"

WATCHLIST_ENTRIES_SQL = """
WITH documents AS (
    SELECT list_id, if(json_valid(doc), doc, '{}')::JSON AS doc FROM watchlist_docs
), elements AS (
    SELECT list_id, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (SELECT list_id, json_extract(doc, '$.tickers[*]') AS items FROM documents))
SELECT list_id, (row_number() OVER (PARTITION BY list_id ORDER BY place))::INT AS position,
    item ->> '$' AS ticker
FROM elements WHERE json_type(item) = 'VARCHAR'"""

HOLDINGS_SQL = f"SELECT DISTINCT list_id, ticker FROM ({WATCHLIST_ENTRIES_SQL})"

_NUMBERED_REQUESTS = """
SELECT *, row_number() OVER (
    PARTITION BY list_id, ticker, verb ORDER BY requested_at, request_id) AS turn
FROM (SELECT DISTINCT * FROM watchlist_requests WHERE ticker IS NOT NULL)"""

WATCHLIST_ADD_SQL = f"""
WITH entries AS ({WATCHLIST_ENTRIES_SQL}),
adds AS (FROM ({_NUMBERED_REQUESTS}) WHERE verb = 'add'),
appended AS (
    SELECT request_id, list_id, ticker,
        row_number() OVER (PARTITION BY list_id ORDER BY requested_at, request_id)
            + (SELECT count(*) FROM entries WHERE entries.list_id = adds.list_id) AS position
    FROM adds ANTI JOIN entries USING (list_id, ticker) WHERE turn = 1
), places AS (
    SELECT list_id, ticker, min(position)::INT AS position
    FROM (FROM entries UNION ALL BY NAME FROM appended) GROUP BY ALL)
SELECT request_id, list_id, ticker,
    if(request_id IN (SELECT request_id FROM appended), 'added', 'already_present') AS status,
    position
FROM adds JOIN places USING (list_id, ticker)"""

WATCHLIST_REMOVE_SQL = f"""
SELECT request_id, list_id, ticker, if(position IS NULL, 'not_found', 'removed') AS status, position
FROM ({_NUMBERED_REQUESTS}) LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY list_id, ticker ORDER BY position) AS turn
    FROM ({WATCHLIST_ENTRIES_SQL})
) USING (list_id, ticker, turn)
WHERE verb = 'remove'"""

WATCHLIST_RETURNS_SQL = f"""
SELECT list_id, trade_year, count(*) AS ticker_count, count(return_pct) AS priced_count,
    avg(return_pct) AS mean_return_pct,
    first(ticker ORDER BY return_pct DESC, ticker) FILTER (return_pct IS NOT NULL) AS best_ticker,
    first(ticker ORDER BY return_pct, ticker) FILTER (return_pct IS NOT NULL) AS worst_ticker
FROM (SELECT *, unnest([2024, 2025]) AS trade_year FROM ({HOLDINGS_SQL}))
LEFT JOIN ({YEAR_STATS_SQL}) USING (trade_year, ticker)
GROUP BY ALL"""

WATCHLIST_REPORTS_SQL = f"""
WITH held AS ({HOLDINGS_SQL}),
best AS (
    SELECT list_id, list({RANKING_LINE} ORDER BY return_pct DESC, ticker)[:10] AS texts
    FROM held JOIN ({STATS_2025_SQL}) USING (ticker) WHERE return_pct IS NOT NULL GROUP BY ALL
), movers AS (
    SELECT list_id, list({COMPARISON_LINE} ORDER BY abs(delta_return) DESC, ticker)[:20] AS texts
    FROM held JOIN ({YEAR_COMPARISON_SQL}) USING (ticker)
    WHERE present_in_a AND present_in_b GROUP BY ALL)
SELECT list_id, coalesce(array_to_string(best.texts, chr(10)), '') AS ranking_body,
    coalesce(array_to_string(movers.texts, chr(10)), '') AS comparison_body
FROM watchlist_docs LEFT JOIN best USING (list_id) LEFT JOIN movers USING (list_id)"""

WATCHLIST_RETURN_SINCE_REQUEST_SQL = f"""
WITH days AS ({DAILY_RETURNS_SQL}),
adds AS (
    SELECT DISTINCT request_id, list_id, {UPPER_TICKER} AS ticker,
        make_timestamp(epoch_us(requested_at))::DATE AS requested_on
    FROM watchlist_requests WHERE verb = 'add' AND ticker IS NOT NULL
), latest AS (SELECT ticker, last(close ORDER BY trade_date) AS latest_price FROM days GROUP BY ALL)
SELECT request_id, list_id, adds.ticker, trade_date AS entry_date, close AS entry_price,
    latest_price, {pct_change_sql("close", "latest_price")} AS return_pct
FROM adds ASOF LEFT JOIN days ON days.ticker = adds.ticker AND requested_on >= trade_date
LEFT JOIN latest ON latest.ticker = adds.ticker"""

MOST_WATCHED_TICKERS_SQL = ranking(
    f"""(SELECT ticker, list_count, return_pct, ({IS_LIQUID}) IS TRUE AS passes_liquid
    FROM (SELECT ticker, count(*) AS list_count FROM ({HOLDINGS_SQL}) GROUP BY ALL)
    LEFT JOIN ({STATS_2025_SQL}) USING (ticker))""",
    order="list_count DESC",
    count=20,
)
