"""Generators for a small dataset with a high rate of edge cases and malformed records.

All data is synthetic, and the corrupt lines and files are intentional.
"""

from __future__ import annotations

import json
import math
import random
from codecs import BOM_UTF8
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

from tests.support import (
    SCHEMAS,
    make_parquet_bytes,
    make_quote_line,
    write_table,
    make_zip,
    make_corrupt_zip,
)

TICKERS = [f"T{index:02}" for index in range(24)] + ["", "t01", "É😀3", "Ａ", '"Q,3']
# Q3 2024 has no quotes, and some dates are exactly 89 or 90 days apart.
DAYS = [
    date(year, 1, 1) + timedelta(offset)
    for year in (2024, 2025)
    for offset in (
        0,
        1,
        30,
        31,
        59,
        62,
        63,
        89,
        90,
        120,
        127,
        150,
        280,
        318,
        319,
        364,
        365,
    )
] + [date(2025, 8, 1), date(2025, 8, 4), date(1500, 3, 1)]
NUMBERS = [
    "1",
    " 2.50 ",
    "+3e2",
    ".5",
    "7.",
    "-4",
    "0",
    "16777217",
    "1e999",
    "1e-320",
    "12,50",
]
NUMBERS += ["NaN", "inf", "1d", "0x10", "1_0", "\t1", "R$ 3.10", "٣", "-", "."]

_MALFORMED_FIELDS = [
    {"day": "20250230"},
    {"day": "2025 1 2"},
    {"day": "00000101"},
    {"close": ""},
    {"close": 0},
    {"close": "-12.5"},
    {"close": "１2é3"},
    {"close": 10**13 - 1},
    {"open": 0},
    {"open": "", "best_ask": 0},
    {"high": 1, "low": 99_999},
    {"best_bid": 99_999},
    {"trades": 0},
    {"trades": "", "quantity": ""},
    {"quantity": "-5"},
    {"turnover": 10**18 - 1},
    {"distribution_no": ""},
    {"market_type": ""},
    {"issuer_name": "\x85　X\nY\xa0\x1c"},
    {"isin": "ÇÃ😀", "expiry": "\t2025 "},
    {"ticker": " T0\xa02\t"},
]


def _generate_lines(rng: random.Random, count: int) -> list[str | None]:
    lines = [
        make_quote_line("HUGE", DAYS[day], quantity=10**18 - 1)
        for day in [1] * 10 + [20, 21] * 6
    ]
    lines += [make_quote_line("HUGE", day) for day in DAYS]
    lines += [
        make_quote_line(ticker, day) for ticker in ("TIE1", "TIE2") for day in DAYS
    ]
    lines += [
        make_quote_line("GAPS", DAYS[day], close=day % 5) for day in (0, 5, 11, 19, 30)
    ]
    for _ in range(count):
        ticker_index = 0 if rng.random() < 1 / 3 else rng.randrange(len(TICKERS))
        fields = {
            "ticker": TICKERS[ticker_index],
            "day": rng.choice(DAYS),
            "close": rng.choice(
                [50, 100, 180, 250, 800, 801, 1000, rng.randrange(900, 1100)]
            ),
            "open": rng.choice([200, 1000, 1111]),
            "market_type": rng.choice(["010"] * 5 + ["020", "030", "070", "080"]),
            "forward_term": rng.choice(["", "", "030"]),
            "trades": rng.randrange(50),
            "quantity": rng.randrange(1 + ticker_index * 3),
            "isin": rng.choice(
                ["", f"I{ticker_index}", f"I{ticker_index + bool(ticker_index % 7)}"]
            ),
            "distribution_no": rng.choice([100, 101]),
        }
        line = make_quote_line(
            **fields | (rng.choice(_MALFORMED_FIELDS) if rng.random() < 0.25 else {})
        )
        edge_cases = [
            None,
            "",
            " \xa0",
            "0",
            " 1x",
            "02" + line[2:],
            line + "é9",
            rng.choice(lines),
        ]
        edge_cases += [
            line[: rng.randrange(245)],
            "00HEAD",
            "99",
            "99".ljust(31) + "00000000003",
        ]
        lines.append(rng.choice(edge_cases) if rng.random() < 0.12 else line)
    return lines


def _random_timestamp(rng: random.Random) -> datetime:
    day = rng.choice([*DAYS[:-1], date(2025, 6, 30), date(2025, 7, 1)])
    return datetime.combine(day, rng.choice([time.min, time(12), time.max]), UTC)


def _generate_quote_lines(rng: random.Random) -> list[tuple]:
    rows = [
        (
            rng.randrange(-(2**63), 2**63),
            f"f{rng.randrange(40)}",
            _random_timestamp(rng),
            line,
        )
        for line in _generate_lines(rng, 3000)
    ]
    complete_file = ["00HEAD", make_quote_line(), "99".ljust(31) + "00000000003"]
    return rows + [
        (line_id, "whole", _random_timestamp(rng), line)
        for line_id, line in enumerate(complete_file)
    ]


def _generate_quote_files(rng: random.Random) -> list[tuple]:
    def make_text(line_ending: str, suffix: str) -> bytes:
        lines = [line or "" for line in _generate_lines(rng, 250)]
        return (line_ending.join(lines) + suffix).encode("latin-1", "replace")

    files = [
        (
            "a.ZIP",
            make_zip(
                {"notes.md": b"x", "d/Q.TXT": make_text("\r\n", "\r\n"), "r.txt": b"01"}
            ),
        ),
        ("b.zip", make_zip({"q.txt": make_text("\n", "")})),
        ("b.zip", make_zip({"q.txt": make_text("\r", "\r\r")})),
        ("c.txt", make_text("\r\n", "\n\n")),
        ("d.zip.dat", b"\x85\x0c\n" + make_text("\n", "\n")),
        ("e.Parquet", make_parquet_bytes(raw=_generate_lines(rng, 250))),
        ("f.parquet", make_parquet_bytes(number=[1, None], extra=["x", "y"])),
        ("empty.txt", b""),
        ("empty.zip", b""),
        ("hollow.zip", make_zip({"q.txt": b""})),
        ("null.txt", None),
        ("cut.zip", make_zip({"q.txt": make_text("\n", "")})[:-30]),
        ("cut.parquet", make_parquet_bytes(raw=["01"])[:-9]),
        ("sum.zip", make_corrupt_zip({"q.txt": make_text("\n", "")}, "q.txt")),
        ("none.zip", make_zip({"q.csv": b"01"})),
    ]
    return [
        (file_id, path, _random_timestamp(rng), content)
        for file_id, (path, content) in enumerate(files)
    ]


def _generate_daily_bars(rng: random.Random) -> list[tuple]:
    days = [day.strftime("%Y%m%d") for day in DAYS] + [
        None,
        "",
        "2025-01-02",
        "20250230",
    ]
    prices = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -1.0,
        8.0,
        8.01,
        8.214,
        200.0,
        200.01,
    ]
    return [
        (
            rng.choice(days),
            "02",
            rng.choice([*TICKERS, None, " T01"]),
            *rng.choices(prices, k=5),
        )
        for _ in range(900)
    ]


def _generate_bar_csv_lines(rng: random.Random) -> list[tuple]:
    lines = [None, "", "  ", "\t", ",", "#x", ",".join(SCHEMAS["daily_bars"])]
    for _ in range(300):
        fields = [
            rng.choice(["20250102", " 20250102", "2025012", ""]),
            "02",
            rng.choice(TICKERS),
        ]
        fields = (fields + rng.choices([*NUMBERS, ""], k=6))[: rng.choice([3, 8, 8, 9])]
        lines.append(
            ",".join(_quote_field(field, ",", rng.random() < 0.1) for field in fields)
        )
    return [(line_id, "bars.csv", line) for line_id, line in enumerate(lines)]


def _generate_broker_prices(rng: random.Random) -> list[tuple]:
    days = [None, "2025-01-02", "2025-01-03", "03/01/2024", ""]
    rows = [
        (
            row_id,
            rng.choice([*TICKERS, None]),
            rng.choice(days),
            1.0,
            rng.choice([*NUMBERS, None]),
        )
        for row_id in rng.sample(range(300), 300)
    ]
    return [*rows, (300, "NEVER", "2025-01-02", 1.0, "n/a")]


def _quote_field(field: str, delimiter: str, force_quotes: bool) -> str:
    needs_quotes = field.startswith('"') or any(
        char in field for char in (delimiter, "\r", "\n")
    )
    return (
        '"' + field.replace('"', '""') + '"' if force_quotes or needs_quotes else field
    )


def generate_delimited_contents(rng: random.Random) -> list[bytes | None]:
    """Generate delimited file contents covering each dialect and parse failure mode."""
    prefix = b"ticker;close\n" + b"A;1\n" * 2044 + b"ABC"
    files = [None, b"", b"\r\n\n", BOM_UTF8, b"a,b", b'""\n""\n']
    files += [b"a,a,,A\n1,2,3,4", b"a;b,c\n1|2\n"]
    files += [
        b'a,b\n1,"x\n2,y\n',
        b'a,b\n"x"y,1\n',
        b'a,b\n5" disk,"q"\n',
        b"a,b\n1,2,3\n",
    ]
    files += [
        b"n\n9223372036854775807\n-9223372036854775808\n",
        b"n\n9223372036854775808\n+1\n",
    ]
    files += [BOM_UTF8 + b"a\xe7,b\n1,2", b"a\xc3", b"\n" * 300 + b"a|b\r1|2\r"]
    files += [
        prefix[:offset] + "😀;2\n".encode() for offset in (8188, 8189, 8190, 8191, 8192)
    ]
    files += [prefix[:offset] + b"\xe7;2\n" for offset in (8190, 8191, 8192)]
    headers = [
        ["Papel", "DT_PREGAO", "VL_FECHAMENTO", "observação"],
        ["ativo", "TICKER", "last", "Ticker"],
        ["cod ativo", "band_width", "fech.", "x"],
        ["CODNEG", "DATA", "PREULT", "note"],
        ["ticker", "date", "close", "memo"],
    ]
    date_pools = [
        ["9", "10", " +8 ", ""],
        ["1e1", "9.5", "-0"],
        ["9", "10", "2025-01-02", ""],
        [""],
    ]
    for _ in range(40):
        delimiter, days = rng.choice(",;\t|"), rng.choice(date_pools)
        notes = ["", "é", 'a;"b",c|\r\nd', "x;", "y" * 900]
        records = [rng.choice(headers)] + [
            [
                rng.choice(TICKERS[20:26]),
                rng.choice(days),
                rng.choice(NUMBERS),
                rng.choice(notes),
            ]
            for _ in range(rng.randrange(40))
        ]
        records[1:] = [
            record[: rng.choice([4] * 20 + [0, 2])] for record in records[1:]
        ]
        lines = [
            delimiter.join(
                _quote_field(field, delimiter, rng.random() < 0.1) for field in record
            )
            for record in records
        ]
        encoding = rng.choice(["utf-8", "utf-8-sig", "latin-1"])
        files.append(rng.choice(["\n", "\r\n"]).join(lines).encode(encoding, "replace"))
    return files


def _generate_export_files(rng: random.Random) -> list[tuple]:
    return [
        (n, f"cotações {n}.csv", content)
        for n, content in enumerate(generate_delimited_contents(rng))
    ]


def _generate_export_archives(rng: random.Random) -> list[tuple]:
    csv_bytes = b"a,b\n1,2\n"
    csv_members = {
        f"d{n}/x.CSV": content
        for n, content in enumerate(generate_delimited_contents(rng)[1:])
    }
    edge_case_members = {
        "d.csv/": b"",
        "../up.csv": csv_bytes,
        "/top.txt": csv_bytes,
        "a..b.txt": csv_bytes,
        "n.md": b"x",
    }
    archives = [
        make_zip(csv_members),
        make_zip(edge_case_members | {"in.zip": make_zip({"x.csv": csv_bytes})}),
        make_corrupt_zip({"bad.csv": b"q,r\n8,9\n", "good.csv": csv_bytes}, "bad.csv"),
        make_zip({"notes.md": b"x"}),
        make_zip({}),
        make_zip(edge_case_members)[:-25],
        b"",
        None,
    ]
    return [
        (archive_id, "uploads/bundle.zip", content)
        for archive_id, content in enumerate(archives)
    ]


def _generate_watchlist_docs(rng: random.Random) -> list[tuple]:
    docs = [
        None,
        "",
        "{}",
        "null",
        "[]",
        "7",
        '{"tickers": ["T01"',
        '{"tickers": ["T01"]} x',
    ]
    docs += ['{"tickers": ["T01"]}}', '[{"tickers": ["T01"]}]', "{'tickers': ['T01']}"]
    docs += ['{"tickers": "T01"}', '{"tickers": null}', '{"tickers": "[\\"T01\\"]"}']
    docs += [
        '{"Tickers": ["T01"]}',
        '{"tickers": ["T01"]},{}',
        '{"tickers": {"0": "T01"}}',
    ]
    docs += [json.dumps({"tickers": TICKERS + ["HUGE", "TIE2", "TIE1"]})]
    entries = [
        *TICKERS[:6],
        *TICKERS[-5:],
        "T00",
        " T01",
        "7",
        7,
        None,
        True,
        ["T02"],
        {"a": 1},
    ]
    for _ in range(20):
        tickers = rng.choices(entries, k=rng.randrange(25))
        docs.append(
            json.dumps({"name": "é", "tickers": tickers}, indent=rng.choice([None, 2]))
        )
    return list(enumerate(reversed(docs)))


def _generate_watchlist_requests(rng: random.Random) -> list[tuple]:
    actions = ["add", "remove"] * 6 + ["ADD", "watch", None]
    tickers = [
        *TICKERS[:6],
        *TICKERS[-5:],
        *["T00"] * 6,
        "é😀3",
        "straße",
        " T01",
        "NEW",
        None,
    ]
    list_ids = (rng.choice([0, rng.randrange(45)]) for _ in range(900))
    rows = [
        (
            request_id,
            list_id,
            _random_timestamp(rng),
            rng.choice(actions),
            rng.choice(tickers),
        )
        for request_id, list_id in enumerate(list_ids)
    ]
    return [
        *rows,
        *rng.choices(rows, k=90),
        (900, 99, _random_timestamp(rng), None, None),
    ]


def _generate_screen_settings(_rng: random.Random) -> list[tuple]:
    return [
        (1, None, None, None, None, None),
        (2, 2025, 1.0, 10, 100.0, 3),
        (3, 2024, 0.0, 0, 0.0, 2**31 - 1),
        (4, 2023, None, None, None, None),
        (5, None, math.nan, None, None, None),
        (6, None, None, None, math.nan, None),
        (7, None, -math.inf, -1, -0.0, 0),
        (8, None, -math.inf, -1, -0.0, 5),
        (9, None, None, None, None, -1),
    ]


def _generate_move_reviews(rng: random.Random) -> list[tuple]:
    causes = ["news", "split", "low_liquidity", None]
    return [
        (
            review_id,
            rng.choice([*TICKERS, None]),
            rng.choice([*DAYS, None]),
            rng.choice(causes),
        )
        for review_id in range(200)
    ]


def write_edge_case_tables(folder: Path) -> Path:
    """Write each table as three part files and return the folder."""
    generators = {
        "quote_lines": _generate_quote_lines,
        "quote_files": _generate_quote_files,
        "daily_bars": _generate_daily_bars,
        "bar_csv_lines": _generate_bar_csv_lines,
        "broker_prices": _generate_broker_prices,
        "export_files": _generate_export_files,
        "export_archives": _generate_export_archives,
        "watchlist_docs": _generate_watchlist_docs,
        "watchlist_requests": _generate_watchlist_requests,
        "screen_settings": _generate_screen_settings,
        "move_reviews": _generate_move_reviews,
    }
    for name, generate in generators.items():
        rows = generate(random.Random(name))
        for part in range(3):
            write_table(folder, name, rows[part::3], f"part-{part}")
    return folder


def write_empty_tables(folder: Path) -> Path:
    """Write an empty table for each schema and return the folder."""
    for name in SCHEMAS:
        write_table(folder, name, [])
    return folder
