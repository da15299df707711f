"""DuckDB SQL for daily time series, market aggregates and return diagnostics."""

from quotemill.plans.inputs_sql import (
    IS_LIQUID,
    USABLE_QUOTES_SQL,
    YEAR_STATS_SQL,
    pct_change_sql,
)

TOTAL_AGGREGATES = """
    try_cast(sum(coalesce(trades, 0)) AS BIGINT) AS total_trades,
    try_cast(sum(coalesce(quantity, 0)) AS BIGINT) AS total_volume,
    sum(coalesce(turnover, 0))::DECIMAL(38, 2) AS total_turnover"""

_DATE_RANGE_AND_RETURN = f"""
    min(trade_date) AS first_date, max(trade_date) AS last_date,
    {pct_change_sql(*(f"{end}(close ORDER BY trade_date, line_id)" for end in ("first", "last")))}
        AS return_pct"""

_DAILY_SERIES = f"""
SELECT *, year(trade_date)::INT AS trade_year, lag(trade_date) OVER history AS prev_date,
    lag(close) OVER history AS prev_close,
    {pct_change_sql("lag(close) OVER history", "close")} AS return_pct,
    distribution_no <> lag(distribution_no) OVER history AS distribution_changed
FROM (
    SELECT ticker, trade_date, last(market_type ORDER BY line_id) AS market_type,
        last(distribution_no ORDER BY line_id) AS distribution_no,
        last(close ORDER BY line_id) AS close,
        try_cast(sum(coalesce(quantity, 0)) AS BIGINT) AS volume
    FROM ({USABLE_QUOTES_SQL}) GROUP BY ALL)
WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)"""

DAILY_RETURNS_SQL = (
    f"SELECT * EXCLUDE (trade_year, distribution_changed) FROM ({_DAILY_SERIES})"
)

TURNOVER_ROLLUP_SQL = f"""
SELECT (3 - grouping(trade_year) - grouping(market_type) - grouping(issuer_name))::INT AS level,
    trade_year, market_type, issuer_name, count(*) AS quote_count,
    count(DISTINCT ticker) AS ticker_count, {TOTAL_AGGREGATES}
FROM ({USABLE_QUOTES_SQL})
GROUP BY ROLLUP (trade_year, market_type, issuer_name) HAVING count(*) > 0"""

MARKET_BREADTH_SQL = f"""
SELECT *, (sum(advancers - decliners) OVER (PARTITION BY market_type ORDER BY trade_date))::BIGINT
    AS advance_line
FROM (
    SELECT trade_date, market_type, count(*) AS ticker_count,
        count(*) FILTER (return_pct > 0) AS advancers,
        count(*) FILTER (return_pct < 0) AS decliners,
        count(*) FILTER (return_pct = 0) AS unchanged,
        median(return_pct) AS median_return_pct
    FROM ({_DAILY_SERIES}) GROUP BY ALL)"""

RETURN_DIAGNOSTICS_SQL = f"""
WITH days AS (SELECT *, year(prev_date) = trade_year AS step FROM ({_DAILY_SERIES})),
years AS (SELECT trade_year, count(DISTINCT trade_date) AS sessions FROM days GROUP BY ALL),
figures AS (
    SELECT trade_year, ticker, median(volume) AS median_volume,
        first(return_pct ORDER BY abs(return_pct) DESC, trade_date)
            FILTER (step AND return_pct IS NOT NULL) AS largest_move_pct,
        first(trade_date ORDER BY abs(return_pct) DESC, trade_date)
            FILTER (step AND return_pct IS NOT NULL) AS largest_move_date,
        count(*) FILTER (step AND distribution_changed) AS distribution_changes
    FROM days GROUP BY ALL)
SELECT trade_year, ticker, return_pct, days_count / sessions AS session_share, median_volume,
    largest_move_pct, largest_move_date, distribution_changes
FROM ({YEAR_STATS_SQL}) JOIN years USING (trade_year) JOIN figures USING (trade_year, ticker)
WHERE {IS_LIQUID}"""

SUSPECTED_SPLITS_SQL = f"""
SELECT ticker, trade_date, prev_date, prev_close, close,
    if(close < prev_close, 'split', 'reverse_split') AS kind,
    larger // smaller + if(larger % smaller * 2 >= smaller, 1, 0) AS ratio
FROM (
    SELECT *, round(greatest(close, prev_close) * 100)::BIGINT AS larger,
        round(least(close, prev_close) * 100)::BIGINT AS smaller
    FROM ({_DAILY_SERIES}))
WHERE market_type NOT IN ('070', '080') AND close > 0 AND prev_close > 0
    AND larger >= 1.8 * smaller AND distribution_changed"""

SPLIT_ADJUSTED_CLOSES_SQL = f"""
SELECT *, close * adjustment AS adjusted_close FROM (
    SELECT d.ticker, d.trade_date, d.close,
        coalesce(product(if(s.kind = 'split', 1 / s.ratio, s.ratio)), 1) AS adjustment
    FROM ({_DAILY_SERIES}) AS d LEFT JOIN ({SUSPECTED_SPLITS_SQL}) AS s
        ON s.ticker = d.ticker AND s.trade_date > d.trade_date
    GROUP BY ALL)"""

SPLIT_ADJUSTED_RETURNS_SQL = f"""
SELECT trade_year, ticker, coalesce(splits, 0) AS split_count, return_pct AS raw_return_pct,
    {pct_change_sql("(first_price * coalesce(factor, 1))", "last_price")} AS adjusted_return_pct
FROM ({YEAR_STATS_SQL}) LEFT JOIN (
    SELECT year(trade_date)::INT AS trade_year, ticker, count(*) AS splits,
        product(if(kind = 'split', 1 / ratio, ratio)) AS factor
    FROM ({SUSPECTED_SPLITS_SQL}) WHERE year(prev_date) = year(trade_date) GROUP BY ALL
) USING (trade_year, ticker)"""

TRADING_GAPS_SQL = f"""
WITH days AS ({_DAILY_SERIES})
SELECT ticker, prev_date, trade_date, count(*) AS missed_sessions, return_pct
FROM days JOIN (SELECT DISTINCT trade_date AS missed FROM days)
    ON missed > prev_date AND missed < trade_date
GROUP BY ALL HAVING count(*) >= 5"""

TICKER_RISK_SQL = f"""
WITH peaks AS (
    SELECT *, max(close) OVER (PARTITION BY trade_year, ticker ORDER BY trade_date) AS peak
    FROM ({_DAILY_SERIES}) WHERE close > 0)
SELECT trade_year, ticker, count(return_pct) AS return_count,
    stddev_samp(return_pct) AS volatility_pct, max(fall) AS max_drawdown_pct,
    first(trade_date ORDER BY fall DESC, trade_date) AS trough_date
FROM (SELECT *, (peak - close) / peak * 100 AS fall FROM peaks) GROUP BY ALL"""

OPTION_UNDERLYING_RETURNS_SQL = f"""
WITH quotes AS ({USABLE_QUOTES_SQL}),
cash AS (FROM quotes WHERE market_type = '010' AND isin <> ''),
series AS (
    SELECT ticker, isin, expiry, {_DATE_RANGE_AND_RETURN}
    FROM quotes WHERE market_type IN ('070', '080') GROUP BY ALL
), priced AS (
    SELECT *,
        (SELECT last(close ORDER BY trade_date, line_id) FROM cash
         WHERE cash.isin = series.isin AND trade_date <= first_date) AS underlying_first,
        (SELECT last(close ORDER BY trade_date, line_id) FROM cash
         WHERE cash.isin = series.isin AND trade_date <= last_date) AS underlying_last
    FROM series)
SELECT *, {pct_change_sql("underlying_first", "underlying_last")} AS underlying_return_pct FROM priced"""

TICKER_LINEAGE_RETURNS_SQL = f"""
WITH RECURSIVE cash AS (FROM ({USABLE_QUOTES_SQL}) WHERE market_type = '010' AND ticker <> ''),
pairs AS (SELECT DISTINCT ticker, isin FROM cash WHERE isin <> ''),
reachable(ticker, other) AS (
    SELECT DISTINCT ticker, ticker FROM cash
    UNION
    SELECT r.ticker, b.ticker FROM reachable AS r
    JOIN pairs AS a ON a.ticker = r.other JOIN pairs AS b ON b.isin = a.isin
), members AS (
    SELECT ticker, min(other) AS lineage, count(*) AS ticker_count FROM reachable GROUP BY ALL)
SELECT * FROM members JOIN (
    SELECT lineage, {_DATE_RANGE_AND_RETURN} FROM cash JOIN members USING (ticker) GROUP BY ALL
) USING (lineage)"""

CORRELATED_PEERS_SQL = f"""
WITH days AS ({_DAILY_SERIES}),
sessions AS (SELECT DISTINCT trade_year, trade_date FROM days),
steps AS (
    FROM days AS d WHERE market_type = '010' AND abs(return_pct) < 15 AND NOT EXISTS (
        FROM sessions AS s WHERE s.trade_date > d.prev_date AND s.trade_date < d.trade_date)
), pairs AS (
    SELECT a.trade_year, a.ticker, b.ticker AS peer, count(*) AS common_days,
        corr(a.return_pct, b.return_pct) AS correlation
    FROM steps AS a JOIN steps AS b ON a.trade_date = b.trade_date AND a.ticker <> b.ticker
    GROUP BY ALL
    HAVING min(a.return_pct) < max(a.return_pct) AND min(b.return_pct) < max(b.return_pct)
)
SELECT trade_year, ticker, (row_number() OVER (
        PARTITION BY trade_year, ticker ORDER BY round(correlation, 9) DESC, peer))::INT AS rank,
    peer, common_days, correlation
FROM pairs AS p
WHERE common_days >= 10
    AND common_days * 2 >= (SELECT count(*) FROM sessions AS s WHERE s.trade_year = p.trade_year)
QUALIFY rank <= 5"""
