"""Naive single-machine reference implementations for logic that can't be expressed in SQL."""

from __future__ import annotations

import codecs
import csv
import io
import json
import math
import re
import statistics
import zipfile
from collections import Counter, defaultdict
from contextlib import suppress
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

COLUMN_ALIASES = (
    "ticker codneg papel codigo ativo",
    "close fechamento preco_fechamento preco last vl_fechamento fech",
    "date data dt timestamp",
)


def file_kind(path: str) -> str:
    return {"zip": "zip", "parquet": "parquet"}.get(
        path.lower().rpartition(".")[2], "text"
    )


def read_file_lines(path: str, content: bytes | None) -> list[str] | None:
    """Return the lines of a quote file, or None if it is unreadable."""
    if content is None:
        return None
    try:
        if file_kind(path) == "parquet":
            values = pq.read_table(io.BytesIO(content)).column(0).to_pylist()
            return ["" if value is None else str(value) for value in values]
        if file_kind(path) == "zip":
            archive = zipfile.ZipFile(io.BytesIO(content))
            content = archive.read(
                [n for n in archive.namelist() if n.lower().endswith(".txt")][0]
            )
    except (zipfile.BadZipFile, IndexError, pa.ArrowException):
        return None
    lines = re.split(r"\r\n|\n|\r", content.decode("latin-1"))
    return lines if lines[-1] else lines[:-1]


def members(content: bytes | None) -> list[tuple[int, str, str, bytes | None]] | None:
    """Return (number, name, status, bytes) per ZIP member, or None if the archive is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return None
    entries = []
    for member_no, info in enumerate(archive.infolist(), 1):
        if info.is_dir():
            continue
        if re.search(r"^/|(^|/)\.\.(/|$)", info.filename):
            entries.append((member_no, info.filename, "unsafe", None))
            continue
        try:
            entries.append((member_no, info.filename, "extracted", archive.read(info)))
        except zipfile.BadZipFile:
            entries.append((member_no, info.filename, "damaged", None))
    return entries


def detect_encoding(content: bytes) -> str:
    try:
        codecs.getincrementaldecoder("utf-8")().decode(
            content[:8192], final=len(content) <= 8192
        )
    except UnicodeDecodeError:
        return "ISO-8859-1"
    return "UTF-8"


def decode_content(content: bytes) -> str | None:
    try:
        return content.removeprefix(codecs.BOM_UTF8).decode(detect_encoding(content))
    except UnicodeDecodeError:
        return None


def detect_delimiter(content: bytes) -> tuple[str, str]:
    text = content.removeprefix(codecs.BOM_UTF8).decode(
        detect_encoding(content), "replace"
    )
    records, in_quotes = [""], False
    for char in text[:2000]:
        if char in "\r\n" and not in_quotes:
            records.append("")
        else:
            records[-1] += "q" if in_quotes else char
        in_quotes ^= char == '"'
    records = [
        record for record in (records[:-1] if len(text) > 2000 else records) if record
    ]
    for char in ",;\t|":
        counts = [record.count(char) for record in records]
        if counts and counts[0] and counts.count(counts[0]) * 10 >= len(counts) * 9:
            return char, "consistent"
    candidates = [char for char in ",;\t|" if char.encode() in content[:8192]]
    return (candidates[0], "present") if candidates else (",", "default")


def number(text: str | None) -> float | None:
    if text is None or not set(text) <= set(" +-.eE0123456789"):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def infer_column_type(column: list[str | None]) -> str:
    values = [value for value in column if value is not None]
    if not values:
        return "empty"
    if any(number(value) is None for value in values):
        return "other"
    all_int64 = all(
        v.strip(" +-").isdigit() and -(2**63) <= int(v) < 2**63 for v in values
    )
    return "integer" if all_int64 else "real"


@dataclass
class Table:
    """A parsed delimited file, stored as a header and string columns."""

    header: list[str]
    columns: list[list[str | None]]

    def typed(self, index: int) -> list:
        cast = {"integer": int, "real": float}.get(
            infer_column_type(self.columns[index]), str
        )
        return [None if value is None else cast(value) for value in self.columns[index]]

    def roles(self) -> list[int | None]:
        names = list(enumerate(name.lower() for name in self.header))
        column_indices = []
        for aliases in map(str.split, COLUMN_ALIASES):
            exact = [
                i for alias in aliases for i, name in reversed(names) if name == alias
            ]
            partial = [
                i for i, name in names if any(alias in name for alias in aliases)
            ]
            column_indices.append([*exact, *partial, None][0])
        return column_indices


def parse_table(content: bytes | None) -> Table | None:
    """Parse a delimited file with the standard library, returning None on failure."""
    text = None if content is None else decode_content(content)
    if text is None:
        return None
    delimiter, _ = detect_delimiter(content)
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=delimiter, strict=True)
    try:
        header, *records = [record for record in reader if record]
    except (csv.Error, ValueError):
        return None
    if any(len(record) > len(header) for record in records):
        return None
    padded = [record + [""] * len(header) for record in records]
    return Table(
        header, [[record[i] or None for record in padded] for i in range(len(header))]
    )


def compute_table_returns(table: Table) -> list[tuple[str, int, float | None]]:
    ticker_index, price_index, date_index = table.roles()
    if ticker_index is None or price_index is None:
        return []
    row_order = range(len(table.columns[0]))
    if date_index is not None:
        days = table.typed(date_index)
        row_order = sorted(
            row_order, key=lambda row: (1,) if days[row] is None else (0, days[row])
        )
    prices_by_ticker = defaultdict(list)
    for row in row_order:
        prices_by_ticker[table.columns[ticker_index][row]].append(
            number(table.columns[price_index][row])
        )
    prices_by_ticker.pop(None, None)
    returns = []
    for ticker, values in prices_by_ticker.items():
        prices = [value for value in values if value is not None]
        return_pct = (
            (prices[-1] - prices[0]) / prices[0] * 100
            if prices and prices[0]
            else math.nan
        )
        returns.append(
            (ticker, len(prices), return_pct if math.isfinite(return_pct) else None)
        )
    return returns


def extract_dated_prices(table: Table | None) -> list[tuple[str, date, float]]:
    """Return (ticker, date, price) for each record in which all three are valid."""
    if table is None or None in table.roles():
        return []
    dated_prices = []
    for ticker, price, day in zip(*(table.columns[index] for index in table.roles())):
        if (
            ticker
            and number(price) is not None
            and re.fullmatch(r"\d{4}(-?)\d\d\1\d\d", day or "")
        ):
            with suppress(ValueError):
                dated_prices.append((ticker, date.fromisoformat(day), number(price)))
    return dated_prices


def is_malformed(doc: str | None) -> bool:
    try:
        return doc is not None and not isinstance(
            json.loads(doc).get("tickers", []), list
        )
    except (AttributeError, ValueError):
        return True


def parse_tickers(doc: str | None) -> list[str]:
    try:
        tickers = json.loads(doc)["tickers"]
    except (TypeError, ValueError, KeyError):
        return []
    return (
        [t for t in tickers if isinstance(t, str)] if isinstance(tickers, list) else []
    )


def replay_requests(
    docs: list[tuple], requests: list[tuple]
) -> tuple[list[tuple], list[tuple]]:
    """Replay requests in order; return final lists with outcome counts, and membership intervals."""
    watchlists = {row[1]: [] for row in requests} | {
        list_id: parse_tickers(doc) for list_id, doc in docs
    }
    intervals = defaultdict(
        list,
        {
            (list_id, t): [[None, None]]
            for list_id in watchlists
            for t in watchlists[list_id]
        },
    )
    counts = Counter()
    for _, list_id, requested_at, action, raw_ticker in sorted(
        set(requests), key=lambda row: (row[2], row[0])
    ):
        if action not in ("add", "remove") or raw_ticker is None:
            continue
        ticker = raw_ticker.upper()
        tickers = watchlists[list_id]
        counts[list_id, action, ticker in tickers] += 1
        if action == "add" and ticker not in tickers:
            tickers.append(ticker)
            intervals[list_id, ticker].append([requested_at, None])
        elif action == "remove" and ticker in tickers:
            tickers.remove(ticker)
            if ticker not in tickers:
                intervals[list_id, ticker][-1][1] = requested_at
    outcomes = [("add", False), ("add", True), ("remove", True), ("remove", False)]
    return (
        [
            (
                list_id,
                watchlists[list_id],
                *(counts[list_id, *outcome] for outcome in outcomes),
            )
            for list_id in watchlists
        ],
        [
            (*key, n, *interval)
            for key in intervals
            for n, interval in enumerate(intervals[key], 1)
        ],
    )


def find_sigma_outliers(series: list[tuple]) -> list[tuple]:
    """Return (date, return, iteration) for each outlier removed by three-sigma clipping."""
    removed, iteration = [], 0
    while len(series) > 1:
        values, iteration = [value for _, value in series], iteration + 1
        mean, stddev = statistics.mean(values), statistics.stdev(values)
        outliers = [
            (day, value) for day, value in series if abs(value - mean) > 3 * stddev
        ]
        if not outliers:
            break
        removed += [(*pair, iteration) for pair in outliers]
        series = [pair for pair in series if pair not in outliers]
    return removed


def build_report_lines(
    stats: list[dict], year, min_price, min_days, min_volume, top_n
) -> dict[str, list[str]]:
    """Build the ranking and movers report lines for one set of screen settings."""
    minimums = {
        "first_price": (min_price, 1),
        "days_count": (min_days, 10),
        "total_volume": (min_volume, 100),
    }
    for name, (configured, default) in minimums.items():
        threshold = default if configured is None else configured
        stats = [
            row for row in stats if row[name] is not None and row[name] >= threshold
        ]
    eligible_by_year = defaultdict(dict)
    for row in stats:
        if row["return_pct"] is not None:
            eligible_by_year[row["trade_year"]][row["ticker"]] = row
    ranking = [
        (-row["return_pct"], ticker, f"{ticker}: {row['return_pct']:.2f}%")
        for ticker, row in eligible_by_year[year or 2025].items()
        if row["last_price"] > 0
    ]
    movers = []
    for ticker in eligible_by_year[2024].keys() & eligible_by_year[2025].keys():
        a = eligible_by_year[2024][ticker]
        b = eligible_by_year[2025][ticker]
        delta = b["return_pct"] - a["return_pct"]
        change = (
            f"{a['return_pct']:.2f}% -> {b['return_pct']:.2f}% (delta {delta:.2f}%)"
        )
        volumes = f"volA={a['total_volume']}, volB={b['total_volume']}"
        movers.append((-abs(delta), ticker, f"{ticker}: {change}, {volumes}"))
    return {
        report: [
            line
            for *_, line in sorted(rows)[: default if top_n is None else max(top_n, 0)]
        ]
        for report, rows, default in (("ranking", ranking, 10), ("movers", movers, 20))
    }
