"""DuckDB SQL for parsing, ranking and aggregating daily bars."""

from quotemill.plans.inputs_sql import (
    BOTH_DIRECTIONS,
    BY_DIRECTION,
    USABLE_BARS_SQL,
    pct_change_sql,
    parse_compact_date_sql,
    parse_finite_number_sql,
    ranking,
)


def build_rounded_returns_sql(group_by: str) -> str:
    """Build SQL for the first price, last price and rounded return of valid bars per group."""
    # Cast via VARCHAR to round the double's shortest decimal representation, not its exact value.
    return f"""
    SELECT *, round(({pct_change_sql("first_price", "last_price")})::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE
        AS return_pct
    FROM (
        SELECT {group_by}, first(close ORDER BY trade_date, close) AS first_price,
            last(close ORDER BY trade_date, close) AS last_price
        FROM ({USABLE_BARS_SQL}) GROUP BY ALL)"""


BAR_CSV_TO_PARQUET_SQL = f"""
WITH records AS (
    SELECT list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')) AS f
    FROM bar_csv_lines
    WHERE trim(line, ' ') <> ''
        AND line <> 'data,bdi,ticker,abertura,maxima,minima,preco_fechamento,volume')
SELECT {parse_compact_date_sql("f[1]")} AS trade_date, f[2] AS bdi_code, f[3] AS ticker,
    {parse_finite_number_sql("f[4]")} / 100 AS open, {parse_finite_number_sql("f[5]")} / 100 AS high,
    {parse_finite_number_sql("f[6]")} / 100 AS low, {parse_finite_number_sql("f[7]")} / 100 AS close,
    {parse_finite_number_sql("f[8]")} AS volume
FROM records"""

_YEAR_RETURNS = f"({build_rounded_returns_sql('trade_year, ticker')})"

TOP_RETURNS_SQL = ranking(_YEAR_RETURNS, "trade_year")

BOTTOM_RETURNS_SQL = ranking(_YEAR_RETURNS, "trade_year", "return_pct ASC")

YEAR_EDGES_SQL = f"""
SELECT * FROM (
    SELECT ticker, max(trade_date) AS date_a, last(close ORDER BY trade_date, close) AS boundary_a,
        max(close) AS extremes_a
    FROM ({USABLE_BARS_SQL}) WHERE trade_year = 2024 GROUP BY ALL
) JOIN (
    SELECT ticker, min(trade_date) AS date_b, first(close ORDER BY trade_date, close) AS boundary_b,
        min(close) AS extremes_b
    FROM ({USABLE_BARS_SQL}) WHERE trade_year = 2025 GROUP BY ALL
) USING (ticker)"""

EXTREMES_RETURNS_SQL = f"""
SELECT ticker, date_a, extremes_a AS price_a, date_b, extremes_b AS price_b,
    {pct_change_sql("extremes_a", "extremes_b")} AS return_pct
FROM ({YEAR_EDGES_SQL})"""

CROSS_YEAR_RANKING_SQL = ranking(
    f"({EXTREMES_RETURNS_SQL}), {BOTH_DIRECTIONS}", "direction", BY_DIRECTION
)

CROSS_YEAR_BOUNDARY_RETURNS_SQL = f"""
SELECT ticker, date_a, boundary_a AS price_a, date_b, boundary_b AS price_b,
    {pct_change_sql("boundary_a", "boundary_b")} AS return_pct,
    {pct_change_sql("extremes_a", "extremes_b")} AS extremes_return_pct
FROM ({YEAR_EDGES_SQL})"""

MONTHLY_BARS_SQL = f"""
SELECT ticker, date_trunc('month', trade_date)::DATE AS month_start,
    first(open ORDER BY trade_date, open) FILTER (isfinite(open)) AS open,
    max(high) FILTER (isfinite(high)) AS high,
    min(low) FILTER (isfinite(low)) AS low,
    last(close ORDER BY trade_date, close) AS close,
    coalesce(sum(volume) FILTER (isfinite(volume)), 0) AS volume,
    count(DISTINCT trade_date) AS days_count
FROM ({USABLE_BARS_SQL}) GROUP BY ALL"""
