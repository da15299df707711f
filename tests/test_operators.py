"""Test operators on small inputs against hand-computed or brute-force results."""

from __future__ import annotations

import math
import random
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal
from itertools import pairwise

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lag, lit, row_number

from quotemill.functions.text import pack_code, unpack_code
from quotemill.operators import compare, decode, joins, ranking, screens, stats
from quotemill.operators.any_schema import find_price_columns
from quotemill.operators.bars import rounded_returns
from quotemill.operators.daily import daily_returns
from quotemill.operators.lineage import connected_components
from quotemill.operators.ordering import with_running_sums_and_lags
from quotemill.operators.peers import find_correlated_peers
from quotemill.plans.ingestion_sql import DECODE_QUOTES_SQL
from quotemill.plans.series_sql import CORRELATED_PEERS_SQL
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    make_line_rows,
    make_lines_df,
    make_quote_line,
    collect_rows,
)


@pytest.fixture(scope="module")
def worked_stats(spark):
    lines = [
        make_quote_line("AAAA3", "20240104", 1200, trades=5, quantity=300),
        make_quote_line("AAAA3", "20240102", 1000, trades=10),
        make_quote_line("AAAA3", "20240103", 1500, trades=5, quantity=200),
        make_quote_line("BBBB4", "20240102", 2500),
        make_quote_line("BBBB4", "20240102", 2000),
        make_quote_line("BBBB4", "20240103", 1500),
        *(
            make_quote_line("PENY3", f"2024010{day}", close)
            for day, close in [(2, 50), (3, 100)]
        ),
        *(
            make_quote_line("ZERO3", f"2024010{day}", close)
            for day, close in [(2, 0), (3, 500)]
        ),
        *(
            make_quote_line("DEAD3", f"2024010{day}", close)
            for day, close in [(2, 400), (3, 0)]
        ),
        *(
            make_quote_line("NOTR3", f"2024010{day}", 200 * day, trades="")
            for day in (4, 5)
        ),
    ]
    return stats.compute_ticker_stats(
        decode.usable_quotes(make_lines_df(spark, lines))
    ).checkpoint()


def test_ticker_stats_order_by_date_then_source_order(worked_stats):
    assert_same_rows(
        worked_stats,
        [
            ("AAAA3", 10.0, 12.0, 3, 20, 600, 20.0),
            ("BBBB4", 25.0, 15.0, 2, 3, 300, -40.0),
            ("PENY3", 0.5, 1.0, 2, 2, 200, 100.0),
            ("ZERO3", 0.0, 5.0, 2, 2, 200, None),
            ("DEAD3", 4.0, 0.0, 2, 2, 200, -100.0),
            ("NOTR3", 8.0, 10.0, 2, 0, 200, 25.0),
        ],
    )


@pytest.mark.parametrize(
    ("screen", "expected"),
    [
        (screens.ACTIVE, ["PENY3", "AAAA3", "BBBB4"]),
        (screens.LIQUID, ["NOTR3", "AAAA3", "BBBB4"]),
        (screens.COMPARABLE, ["NOTR3", "AAAA3", "BBBB4", "DEAD3"]),
    ],
)
def test_each_screen_selects_expected_tickers(worked_stats, screen, expected):
    ranked_df = screens.screened_top(worked_stats, replace(screen, min_days=2))
    assert sorted(collect_rows(ranked_df.select("rank", "ticker"))) == list(
        enumerate(expected, 1)
    )


def test_swapping_periods_negates_deltas(worked_stats):
    a_df = worked_stats.filter("ticker < 'P'")
    b_df = worked_stats.filter("ticker > 'B'").withColumn("return_pct", lit(7.0))
    delta_cols = ["delta_return", "delta_volume", "delta_days"]
    negated_df = compare.compare_periods(b_df, a_df).select(
        "ticker", *(-col(name) for name in delta_cols)
    )
    assert_same_rows(
        compare.compare_periods(a_df, b_df).select("ticker", *delta_cols), negated_df
    )


def test_decode_quotes_round_trips_all_fields(spark):
    price_fields = [
        "open",
        "high",
        "low",
        "avg_price",
        "close",
        "best_bid",
        "best_ask",
        "strike",
    ]
    cents = {
        name: 1001 + index
        for index, name in enumerate([*price_fields, "strike_points"])
    }
    other_fields = {
        "trades": 12345,
        "quantity": 10**17 + 1,
        "quote_factor": 1000,
        "distribution_no": 321,
    }
    other_fields |= {
        "ticker": "ÉX3",
        "issuer_name": "AÇÃO  ÚNICA",
        "forward_term": "030",
        "isin": "XX1",
    }
    line = make_quote_line(day="20240229", turnover=10**18 - 1, **cents, **other_fields)
    decoded = decode.decode_quotes(make_lines_df(spark, [line])).first().asDict()
    expected = {name: value / 100 for name, value in cents.items()} | other_fields
    expected |= {
        "trade_date": date(2024, 2, 29),
        "turnover": Decimal("9999999999999999.99"),
    }
    assert {name: decoded[name] for name in expected} == expected


def test_decode_quotes_handles_invalid_character_or_truncation_at_any_offset(spark):
    # The lines are corrupted on purpose.
    line = make_quote_line(close=123456, isin="XX0000000001")
    lines = [
        line[:offset] + char + line[offset + 1 :]
        for offset in range(245)
        for char in "é😀\t-.\xa0"
    ]
    lines += [line[:offset] for offset in range(245)] + [line + "é"]
    connection = duckdb.connect()
    connection.register(
        "quote_lines", make_arrow_table("quote_lines", make_line_rows(lines))
    )
    decoded_df = decode.decode_quotes(
        make_lines_df(spark, lines).select("line_id", "line")
    )
    assert_matches_sql(decoded_df.drop("line"), connection, DECODE_QUOTES_SQL)


def test_source_order_is_preserved_for_extreme_line_ids(spark):
    line_ids = [(-(2**40), 5), (-1, 2**40), (0, -3), (0, 2**32), (2**22, 0), (2**62, 1)]
    rows = [
        (line_id, make_quote_line(close=100 * close))
        for close, line_id in enumerate(line_ids, 1)
    ]
    lines_df = spark.createDataFrame(
        rows, "line_id struct<file_id: long, line_no: long>, line string"
    )
    actual = stats.compute_yearly_stats(decode.usable_quotes(lines_df)).first()
    assert (actual.first_price, actual.last_price) == (1.0, 6.0)


def test_same_day_bars_are_ordered_by_exact_close(spark):
    boundary_values = [0.0, 5e-324, 1e-300, 0.1, 1.0, 8.0, 2.0**29, 2.0**1000]
    magnitudes = {
        math.nextafter(value, target)
        for value in boundary_values
        for target in (0, value, math.inf)
    }
    closes = sorted({sign * close for close in magnitudes for sign in (1, -1)})
    close_pairs = dict(enumerate(pairwise(closes)))
    rows = [
        (ticker, date(2025, 1, 2), close)
        for ticker, pair in close_pairs.items()
        for close in pair
    ]
    bars_df = spark.createDataFrame(rows, "ticker int, trade_date date, close double")
    returns_df = rounded_returns(bars_df)
    assert {
        row[0]: row[1:] for row in collect_rows(returns_df.drop("return_pct"))
    } == close_pairs


def test_pack_code_round_trips_short_codes(spark):
    codes = [None, "", "0", "010", "\0", "a\0", "é\ufeff😀", "\U0010ffff" * 3]
    codes_df = spark.createDataFrame([(code,) for code in codes], "code string")
    assert_same_rows(codes_df.select(unpack_code(pack_code(col("code")))), codes_df)


def test_usable_quotes_rejects_unknown_fields(spark):
    with pytest.raises(ValueError, match="Unknown quote fields"):
        decode.usable_quotes(make_lines_df(spark, []), ["volume"])


def test_running_sums_and_lags_match_window_when_group_spans_partitions(scattered):
    group_expr = (
        "CASE WHEN id % 3 > 0 THEN 20 WHEN id % 2 > 0 THEN id % 50 END AS owner"
    )
    df = scattered.range(3000).selectExpr(
        group_expr, "id * 7 % 3001 AS place", "id % 11 AS amount"
    )
    amount = col("amount")
    window = Window.partitionBy("owner").orderBy("place")
    assert_same_rows(
        with_running_sums_and_lags(
            df, ["owner"], ["place"], {"reached": amount}, {"before": amount}
        ),
        df.select("*", F.sum(amount).over(window), lag(amount).over(window)),
    )


@pytest.mark.parametrize("count", [0, 3, 1200])
@pytest.mark.parametrize("within", [[], ["market"]])
def test_top_sorts_nulls_last_and_breaks_ties_by_ticker(scattered, count, within):
    df = scattered.range(2600).selectExpr(
        "id % 2 AS market",
        "string(id) AS ticker",
        "double(nullif(id % 5, 0)) AS return_pct",
    )
    window = Window.partitionBy(*within).orderBy(asc_nulls_last("return_pct"), "ticker")
    expected_df = df.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= count
    )
    ranked_df = ranking.top(df, count, within=within, descending=False)
    assert_same_rows(ranked_df, expected_df.select(*ranked_df.columns))


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 900)),
        (300, 300),
    ]
    expected = [(node, 0) for node in range(1, 200)] + [
        (n, 500) for n in [*range(501, 900), 999]
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )


def test_correlated_peers_are_independent_of_block_size(spark):
    rng = random.Random(7)
    days = [date(2025, 1, 1) + timedelta(n) for n in range(25)]
    price_series = [[rng.randrange(960, 1040) for _ in days] for _ in range(20)]
    # Identical series produce ties. The last series varies only on a day missing from many others.
    price_series += [price_series[0]] * 7 + [[1000] * 24 + [1010]]
    lines = [
        make_quote_line(f"T{index}", day, close)
        for index, closes in enumerate(price_series)
        for day, close in zip(days, closes)
        if index >= 20 or rng.random() < (0.9 if day < days[-1] else 0.5)
    ]
    connection = duckdb.connect()
    connection.register(
        "quote_lines", make_arrow_table("quote_lines", make_line_rows(lines))
    )
    daily_df = daily_returns(
        decode.usable_quotes(make_lines_df(spark, lines), ["market_type"])
    )
    peers = find_correlated_peers(daily_df, block_size=9).toArrow()
    assert len(peers) > 100
    assert_matches_sql(peers, connection, CORRELATED_PEERS_SQL)


def test_salted_join_matches_unsalted_join(scattered):
    left_df = scattered.range(300).selectExpr("id % 3 AS year", "id AS ticker")
    right_df = scattered.range(6).selectExpr("id % 2 AS year", "id AS setting")
    oversized_row_count = joins.MAX_BROADCAST_ROWS + 1
    salted_df = joins.join_on_coarse_keys(
        left_df, right_df, oversized_row_count, ["year"], "ticker"
    )
    assert_same_rows(salted_df, left_df.join(right_df, "year"))


@pytest.mark.parametrize(
    ("names", "explicit", "expected"),
    [
        (["ativo", "TICKER", "last", "Close"], {}, ("TICKER", "Close", None)),
        (
            ["cod.papel", "band_width", "x_fech"],
            {},
            ("cod.papel", "x_fech", "band_width"),
        ),
        (
            ["CODNEG", "PREULT", "DATA"],
            {"price": "PREULT"},
            ("CODNEG", "PREULT", "DATA"),
        ),
    ],
)
def test_price_columns_are_resolved_by_name(spark, names, explicit, expected):
    assert (
        find_price_columns(spark.createDataFrame([names], names), **explicit)
        == expected
    )


def test_missing_price_column_error_lists_available_columns(spark):
    with pytest.raises(
        ValueError, match=r"No price column found among \['ticker', 'PREULT'\]"
    ):
        find_price_columns(spark.createDataFrame([], "ticker string, PREULT double"))
