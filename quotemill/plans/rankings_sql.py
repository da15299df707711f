"""DuckDB SQL for ticker statistics, screens and rankings."""

from quotemill.plans.inputs_sql import (
    BOTH_DIRECTIONS,
    BY_DIRECTION,
    IS_ACTIVE,
    IS_COMPARABLE,
    IS_LIQUID,
    QUOTES_SQL,
    RANKING_LINE,
    RECEIVED_ON,
    STATS_2025_SQL,
    USABLE_QUOTES_SQL,
    YEAR_STATS_SQL,
    pct_change_sql,
    parse_finite_number_sql,
    ranking,
    build_stats_sql,
)

TICKER_YEAR_STATS_SQL = YEAR_STATS_SQL

SCREENED_TOP_RETURNS_SQL = ranking(f"({STATS_2025_SQL}) WHERE {IS_LIQUID}")

ACTIVE_TOP_RETURNS_SQL = ranking(f"({STATS_2025_SQL}) WHERE {IS_ACTIVE}")

RANK_ALL_RETURNS_SQL = f"""
SELECT row_number() OVER (ORDER BY return_pct DESC NULLS LAST, ticker) AS rank, ticker, return_pct
FROM ({STATS_2025_SQL})"""

BROKER_RETURNS_SQL = f"""
WITH prices AS (
    SELECT *, {parse_finite_number_sql("vl_fechamento")} AS price FROM broker_prices
    WHERE cod_papel IS NOT NULL
), ends AS (
    SELECT cod_papel AS ticker,
        first(price ORDER BY dt_pregao NULLS LAST, row_id) FILTER (price IS NOT NULL) AS a,
        last(price ORDER BY dt_pregao NULLS LAST, row_id) FILTER (price IS NOT NULL) AS b
    FROM prices GROUP BY ALL)
SELECT ticker, CASE WHEN isfinite({pct_change_sql("a", "b")}) THEN {pct_change_sql("a", "b")} END AS return_pct
FROM ends"""

ANY_SCHEMA_TOP_RETURNS_SQL = ranking(f"({BROKER_RETURNS_SQL})")

# The report header is free-form text, so it is omitted here.
REPORT_BODIES_SQL = f"""
WITH checked AS (
    SELECT *, return_pct IS NOT NULL AND CASE screen
        WHEN 'active' THEN {IS_ACTIVE} WHEN 'liquid' THEN {IS_LIQUID} ELSE true END AS kept
    FROM ({YEAR_STATS_SQL}), (VALUES ('none'), ('active'), ('liquid')) AS screens(screen)
), listed AS (
    SELECT trade_year, screen, coalesce(
        list({RANKING_LINE} ORDER BY return_pct DESC, ticker) FILTER (kept), [])[:10] AS texts
    FROM checked GROUP BY ALL)
SELECT trade_year, screen, len(texts)::INT AS row_count,
    coalesce(array_to_string(texts, chr(10)), '') AS body
FROM listed"""

SCREEN_VERDICTS_SQL = f"""
SELECT trade_year, ticker,
    ({IS_ACTIVE}) IS TRUE AS passes_active,
    ({IS_LIQUID}) IS TRUE AS passes_liquid,
    ({IS_COMPARABLE}) IS TRUE AS passes_comparable,
    list_filter([
        if(first_price > 0, NULL, 'priced_start'),
        if(first_price >= 1, NULL, 'min_first_price'),
        if(last_price > 0, NULL, 'priced_end'),
        if(days_count >= 10, NULL, 'min_days'),
        if(total_trades > 0, NULL, 'any_trades'),
        if(total_volume >= 1, NULL, 'any_volume'),
        if(total_volume >= 100, NULL, 'min_volume')
    ], lambda test: test IS NOT NULL) AS failed_tests
FROM ({YEAR_STATS_SQL})"""

SCREEN_SETTINGS_SWEEP_SQL = f"""
SELECT setting_id,
    (row_number() OVER (PARTITION BY setting_id ORDER BY return_pct DESC, ticker))::INT AS rank,
    ticker, return_pct, count(*) OVER (PARTITION BY setting_id) AS passed_count
FROM screen_settings AS s JOIN ({YEAR_STATS_SQL}) AS y
    ON y.trade_year = coalesce(s.trade_year, 2025)
WHERE first_price >= coalesce(min_first_price, 1) AND last_price > 0
    AND days_count >= coalesce(min_days, 10) AND total_volume >= coalesce(min_volume, 100)
    AND return_pct IS NOT NULL
QUALIFY rank <= coalesce(top_n, 10)"""

_PRICES_BY_FIELD = f"""(
    UNPIVOT (SELECT * FROM ({QUOTES_SQL}) WHERE trade_date IS NOT NULL)
    ON "open", high, low, avg_price, "close", best_bid, best_ask
    INTO NAME price_field VALUE price)"""

RETURNS_BY_PRICE_FIELD_SQL = f"""
SELECT * EXCLUDE (total_trades, total_volume) FROM (
{build_stats_sql("year(trade_date)::INT AS trade_year, ticker, price_field", _PRICES_BY_FIELD, "price")})
"""

_MONTH_STATS = build_stats_sql(
    "date_trunc('month', trade_date)::DATE AS month_start, ticker",
    f"({USABLE_QUOTES_SQL})",
)

MONTHLY_TOP_RETURNS_SQL = ranking(
    f"""({_MONTH_STATS}), {BOTH_DIRECTIONS}
    WHERE first_price >= 1 AND last_price > 0 AND days_count >= 2 AND total_volume >= 100""",
    "month_start, direction",
    BY_DIRECTION,
)

RANKING_BACKTEST_SQL = f"""
WITH months AS ({_MONTH_STATS}),
members AS (
    SELECT month_start, direction AS portfolio, ticker, last_price FROM ({MONTHLY_TOP_RETURNS_SQL})
    UNION ALL
    SELECT month_start, 'all', ticker, last_price FROM months
    WHERE first_price >= 1 AND last_price > 0 AND days_count >= 2 AND total_volume >= 100
), held AS (
    SELECT m.month_start, portfolio, n.last_price IS NULL AS unquoted,
        (coalesce(n.last_price, m.last_price) - m.last_price) / m.last_price * 100 AS earned
    FROM members AS m LEFT JOIN months AS n
        ON n.ticker = m.ticker AND n.month_start = m.month_start + INTERVAL 1 MONTH
    WHERE m.month_start + INTERVAL 1 MONTH IN (SELECT month_start FROM months)
)
SELECT month_start, portfolio, count(*) AS member_count,
    count(*) FILTER (earned > 0) AS winner_count, count(*) FILTER (unquoted) AS unquoted_count,
    avg(earned) AS mean_return_pct,
    product(1 + avg(earned) / 100) OVER (PARTITION BY portfolio ORDER BY month_start) AS growth
FROM held GROUP BY month_start, portfolio"""

_MARKET_STATS = build_stats_sql(
    "trade_year, market_type, ticker", f"({USABLE_QUOTES_SQL})"
)

TOP_RETURNS_BY_MARKET_SQL = ranking(
    f"({_MARKET_STATS}) WHERE {IS_LIQUID}", "trade_year, market_type"
)

_AS_OF_STATS = build_stats_sql(
    "as_of, ticker",
    f"""({USABLE_QUOTES_SQL}),
    (SELECT last_day(make_date(2025, m, 1)) AS as_of FROM range(1, 13) AS months(m))
    WHERE trade_date BETWEEN DATE '2025-01-01' AND as_of AND {RECEIVED_ON} <= as_of""",
)

TOP_RETURNS_AS_KNOWN_SQL = ranking(f"({_AS_OF_STATS}) WHERE {IS_LIQUID}", "as_of")

_TRAILING_STATS = build_stats_sql(
    "ticker, day",
    """quotes JOIN (SELECT DISTINCT ticker, trade_date AS day FROM quotes) USING (ticker)
    WHERE trade_date BETWEEN day - 89 AND day""",
)

ROLLING_SCREEN_SQL = f"""
WITH quotes AS ({USABLE_QUOTES_SQL})
SELECT * RENAME (day AS trade_date), ({IS_LIQUID}) IS TRUE AS passes FROM ({_TRAILING_STATS})"""
