"""DuckDB SQL for intermediate tables shared across queries.

The SQL favors readability over performance and is independent of the Spark implementation.
"""

from __future__ import annotations

_WHITESPACE_PATTERN = r"[\pZ\t-\r\x1c-\x1f\x{85}]"


def trim_sql(expr: str) -> str:
    """Build SQL that trims leading and trailing whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def remove_whitespace_sql(expr: str) -> str:
    """Build SQL that removes all whitespace from ``expr``."""
    return f"regexp_replace({expr}, '{_WHITESPACE_PATTERN}', '', 'g')"


def parse_compact_date_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a YYYYMMDD date, returning null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') AND {expr} NOT LIKE '0000%'
        THEN try_strptime({expr}, '%Y%m%d')::DATE END"""


def parse_finite_number_sql(expr: str) -> str:
    """Build SQL that parses a decimal string as a finite double, returning null if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def digits(start: int, end: int) -> str:
    """Build SQL that parses the digits in ``line[start:end]`` (1-based, inclusive) as a BIGINT."""
    return f"try_cast(regexp_replace(line[{start}:{end}], '[^0-9]', '', 'g') AS BIGINT)"


def pct_change_sql(first: str, last: str) -> str:
    """Build SQL for the percentage change from ``first`` to ``last``."""
    return f"({last} - {first}) / nullif({first}, 0) * 100"


def build_stats_sql(group_by: str, source: str, price_col: str = "close") -> str:
    """Build SQL for summary statistics of the quotes in ``source``, grouped by ``group_by``."""
    return f"""
    SELECT *, {pct_change_sql("first_price", "last_price")} AS return_pct FROM (
        SELECT {group_by},
            first({price_col} ORDER BY trade_date, line_id) AS first_price,
            last({price_col} ORDER BY trade_date, line_id) AS last_price,
            count(DISTINCT trade_date) AS days_count,
            try_cast(sum(coalesce(trades, 0)) AS BIGINT) AS total_trades,
            try_cast(sum(coalesce(quantity, 0)) AS BIGINT) AS total_volume
        FROM {source} GROUP BY ALL)"""


def ranking(
    source: str, partition_by: str = "", order: str = "return_pct DESC", count: int = 10
) -> str:
    """Build SQL that ranks ``source`` by ``order`` and keeps the top ``count`` per partition."""
    partition_clause, select_prefix = (
        (f"PARTITION BY {partition_by}", f"{partition_by},")
        if partition_by
        else ("", "")
    )
    other_cols = f"* EXCLUDE ({partition_by})" if partition_by else "*"
    return f"""
    SELECT {select_prefix}
        (row_number() OVER ({partition_clause} ORDER BY {order} NULLS LAST, ticker))::INT AS rank, {other_cols}
    FROM {source} QUALIFY rank <= {count}"""


IS_COMPARABLE = "first_price >= 1 AND days_count >= 10 AND total_volume >= 100"
IS_LIQUID = f"{IS_COMPARABLE} AND last_price > 0"
IS_ACTIVE = """first_price > 0 AND last_price > 0 AND days_count >= 10 AND total_trades > 0
    AND total_volume >= 1"""
BOTH_DIRECTIONS = "(VALUES ('desc'), ('asc')) AS directions(direction)"
BY_DIRECTION = "CASE direction WHEN 'desc' THEN -return_pct ELSE return_pct END"
RECEIVED_ON = "make_timestamp(epoch_us(received_at))::DATE"
IS_FIRST_LOAD = "received_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'"
RANKING_LINE = "ticker || printf(': %.2f%%', return_pct)"
COMPARISON_LINE = """ticker || printf(': %.2f%% -> %.2f%% (delta %.2f%%), volA=%d, volB=%d',
    return_pct_a, return_pct_b, delta_return, total_volume_a, total_volume_b)"""

QUOTES_SQL = f"""
SELECT line_id, file_name, received_at, line,
    line[1:2] AS record_type,
    {parse_compact_date_sql("line[3:10]")} AS trade_date,
    {trim_sql("line[11:12]")} AS bdi_code,
    {remove_whitespace_sql("line[13:24]")} AS ticker,
    {trim_sql("line[25:27]")} AS market_type,
    {trim_sql("line[28:39]")} AS issuer_name,
    {trim_sql("line[40:49]")} AS security_spec,
    {trim_sql("line[50:52]")} AS forward_term,
    {trim_sql("line[53:56]")} AS currency,
    {digits(57, 69)} / 100 AS open,
    {digits(70, 82)} / 100 AS high,
    {digits(83, 95)} / 100 AS low,
    {digits(96, 108)} / 100 AS avg_price,
    {digits(109, 121)} / 100 AS close,
    {digits(122, 134)} / 100 AS best_bid,
    {digits(135, 147)} / 100 AS best_ask,
    {digits(148, 152)} AS trades,
    {digits(153, 170)} AS quantity,
    ({digits(171, 188)}::DECIMAL(20, 0) * 0.01)::DECIMAL(18, 2) AS turnover,
    {digits(189, 201)} / 100 AS strike,
    {trim_sql("line[202:202]")} AS strike_index,
    {trim_sql("line[203:210]")} AS expiry,
    {digits(211, 217)} AS quote_factor,
    {digits(218, 230)} / 100 AS strike_points,
    {trim_sql("line[231:242]")} AS isin,
    {digits(243, 245)} AS distribution_no
FROM quote_lines WHERE starts_with(line, '01')"""

USABLE_QUOTES_SQL = f"""
SELECT *, year(trade_date)::INT AS trade_year FROM ({QUOTES_SQL})
WHERE trade_date IS NOT NULL AND close IS NOT NULL"""

YEAR_STATS_SQL = build_stats_sql("trade_year, ticker", f"({USABLE_QUOTES_SQL})")
STATS_2024_SQL = (
    f"SELECT * EXCLUDE (trade_year) FROM ({YEAR_STATS_SQL}) WHERE trade_year = 2024"
)
STATS_2025_SQL = (
    f"SELECT * EXCLUDE (trade_year) FROM ({YEAR_STATS_SQL}) WHERE trade_year = 2025"
)

BARS_SQL = f"""
SELECT {parse_compact_date_sql("data")} AS trade_date, bdi AS bdi_code, ticker, abertura AS open,
    maxima AS high, minima AS low, preco_fechamento AS close, volume
FROM daily_bars"""

USABLE_BARS_SQL = f"""
SELECT *, year(trade_date)::INT AS trade_year FROM ({BARS_SQL})
WHERE ticker IS NOT NULL AND trade_date IS NOT NULL AND isfinite(close)"""
