"""DuckDB SQL for data quality checks on raw lines and decoded quotes."""

from quotemill.plans.ingestion_sql import LATEST_VERSIONS_SQL
from quotemill.plans.inputs_sql import (
    QUOTES_SQL,
    RECEIVED_ON,
    USABLE_QUOTES_SQL,
    YEAR_STATS_SQL,
    parse_compact_date_sql,
    digits,
    build_stats_sql,
    trim_sql,
)

RECORD_TYPE_COUNTS_SQL = f"""
SELECT coalesce({trim_sql("line[1:2]")}, '') AS record_type, count(*) AS line_count,
    count(DISTINCT file_name) AS file_count
FROM quote_lines GROUP BY ALL"""

QUARANTINE_BAD_LINES_SQL = f"""
SELECT * FROM (
    SELECT line_id, file_name, CASE
        WHEN line[1:2] IN ('00', '99') THEN NULL
        WHEN line IS NULL OR {trim_sql("line")} = '' THEN 'empty'
        WHEN line[1:2] <> '01' THEN 'unknown_type'
        WHEN length(line) <> 245 THEN 'wrong_length'
        WHEN {parse_compact_date_sql("line[3:10]")} IS NULL THEN 'bad_date'
        WHEN {trim_sql("line[13:24]")} = '' THEN 'blank_ticker'
        WHEN regexp_matches(line[57:201] || line[211:230] || line[243:245], '[^0-9]')
            THEN 'bad_number'
        END AS reason, line
    FROM quote_lines
) WHERE reason IS NOT NULL"""

DELIVERY_AUDIT_SQL = f"""
WITH marked AS (
    SELECT *, line[1:2] AS kind, line_id > min(line_id) OVER (PARTITION BY line) AS seen_before
    FROM quote_lines
), files AS (
    SELECT file_name, count(*) AS line_count, count(*) FILTER (kind = '01') AS quote_count,
        count(*) FILTER (kind = '00') > 0 AS has_header,
        last({digits(32, 42)} ORDER BY line_id) FILTER (kind = '99') AS declared_count,
        count(*) FILTER (kind = '01' AND {parse_compact_date_sql("line[3:10]")} < {RECEIVED_ON}) AS late,
        count(*) FILTER (kind = '01' AND seen_before) AS repeated
    FROM marked GROUP BY ALL)
SELECT * EXCLUDE (late, repeated), (has_header AND declared_count = line_count) IS TRUE AS complete,
    late AS late_quotes, repeated AS repeated_quotes
FROM files"""

_NUMERIC_FIELDS = """open high low avg_price close best_bid best_ask trades quantity turnover strike
    quote_factor strike_points distribution_no"""

FIELD_QUALITY_PROFILE_SQL = f"WITH quotes AS ({QUOTES_SQL})" + " UNION ALL ".join(f"""
    SELECT market_type, '{name}' AS field, count(*) AS quote_count,
        count(*) FILTER ({name} IS NULL) AS null_count, count(*) FILTER ({name} = 0) AS zero_count,
        min({name})::DOUBLE AS min_value, max({name})::DOUBLE AS max_value
    FROM quotes GROUP BY market_type""" for name in _NUMERIC_FIELDS.split())

PRICE_CONSISTENCY_CHECK_SQL = f"""
SELECT * FROM (
    SELECT line_id, ticker, trade_date, list_filter([
        if(close = 0, 'zero_close', NULL),
        if(high < low, 'high_below_low', NULL),
        if(open < low OR open > high, 'open_outside', NULL),
        if(close < low OR close > high, 'close_outside', NULL),
        if(avg_price < low OR avg_price > high, 'average_outside', NULL),
        if(best_bid > best_ask AND best_ask > 0, 'crossed_offers', NULL),
        if(trades = 0 AND quantity > 0 OR quantity = 0 AND trades > 0, 'activity_mismatch', NULL)
    ], lambda problem: problem IS NOT NULL) AS problems
    FROM ({USABLE_QUOTES_SQL})
) WHERE len(problems) > 0"""

CORRECTION_IMPACT_SQL = f"""
SELECT trade_year, ticker, superseded_count,
    raw.total_volume AS raw_volume, net.total_volume AS net_volume,
    raw.return_pct AS raw_return_pct, net.return_pct AS net_return_pct
FROM ({YEAR_STATS_SQL}) AS raw
JOIN ({build_stats_sql("trade_year, ticker", f"({LATEST_VERSIONS_SQL})")}) AS net
    USING (trade_year, ticker)
JOIN (
    SELECT trade_year, ticker,
        count(*) - count(DISTINCT (trade_date, market_type, forward_term)) AS superseded_count
    FROM ({USABLE_QUOTES_SQL}) GROUP BY ALL
) USING (trade_year, ticker)
WHERE superseded_count > 0"""
