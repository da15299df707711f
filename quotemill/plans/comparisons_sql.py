"""DuckDB SQL for year-over-year and quarter-over-quarter comparisons."""

from quotemill.plans.inputs_sql import (
    COMPARISON_LINE,
    IS_COMPARABLE,
    STATS_2024_SQL,
    STATS_2025_SQL,
    USABLE_QUOTES_SQL,
    YEAR_STATS_SQL,
    ranking,
    build_stats_sql,
)

_FLAGS_AND_DELTAS = """
    a.days_count IS NOT NULL AS present_in_a,
    b.days_count IS NOT NULL AS present_in_b,
    b.return_pct - a.return_pct AS delta_return,
    coalesce(b.total_volume, 0) - coalesce(a.total_volume, 0) AS delta_volume,
    coalesce(b.days_count, 0) - coalesce(a.days_count, 0) AS delta_days"""

YEAR_COMPARISON_SQL = f"""
SELECT ticker,
    a.first_price AS first_price_a, a.last_price AS last_price_a, a.days_count AS days_count_a,
    a.total_trades AS total_trades_a, a.total_volume AS total_volume_a,
    a.return_pct AS return_pct_a,
    b.first_price AS first_price_b, b.last_price AS last_price_b, b.days_count AS days_count_b,
    b.total_trades AS total_trades_b, b.total_volume AS total_volume_b,
    b.return_pct AS return_pct_b,
    {_FLAGS_AND_DELTAS}
FROM (FROM ({STATS_2024_SQL}) WHERE {IS_COMPARABLE}) AS a
FULL JOIN (FROM ({STATS_2025_SQL}) WHERE {IS_COMPARABLE}) AS b USING (ticker)"""

TOP_MOVERS_SQL = ranking(
    f"""(SELECT ticker, return_pct_a, return_pct_b, total_volume_a, total_volume_b, delta_return,
        abs(delta_return) AS abs_delta, {COMPARISON_LINE} AS report_line
    FROM ({YEAR_COMPARISON_SQL}) WHERE present_in_a AND present_in_b)""",
    order="abs_delta DESC",
    count=20,
)

_QUARTER_STATS = build_stats_sql(
    "date_trunc('quarter', trade_date)::DATE AS quarter_start, ticker",
    f"({USABLE_QUOTES_SQL})",
)

QUARTER_COMPARISON_SQL = f"""
WITH stats AS ({_QUARTER_STATS}),
b AS (FROM stats WHERE first_price >= 1 AND days_count >= 2 AND total_volume >= 100),
a AS (SELECT * REPLACE ((quarter_start + INTERVAL 3 MONTH)::DATE AS quarter_start) FROM b),
pairs AS (
    SELECT quarter_start, ticker, {_FLAGS_AND_DELTAS}
    FROM a FULL JOIN b USING (quarter_start, ticker))
SELECT * FROM pairs
WHERE quarter_start IN (SELECT quarter_start FROM stats)
    AND (quarter_start - INTERVAL 3 MONTH)::DATE IN (SELECT quarter_start FROM stats)"""

TICKER_CHURN_SQL = f"""
WITH states AS (
    SELECT *, if({IS_COMPARABLE}, 'passed', 'screened_out') AS state FROM ({YEAR_STATS_SQL}))
SELECT coalesce(a.state, 'absent') AS state_a, coalesce(b.state, 'absent') AS state_b,
    count(*) AS ticker_count,
    try_cast(sum(coalesce(a.total_volume, 0)) AS BIGINT) AS volume_a,
    try_cast(sum(coalesce(b.total_volume, 0)) AS BIGINT) AS volume_b
FROM (FROM states WHERE trade_year = 2024) AS a
FULL JOIN (FROM states WHERE trade_year = 2025) AS b USING (ticker)
GROUP BY ALL"""
