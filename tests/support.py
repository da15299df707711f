"""Shared test data builders and assertion helpers."""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

FIXED_TIMESTAMP = datetime(2025, 1, 2, 21, tzinfo=UTC)

_TIMESTAMP = pa.timestamp("us", "UTC")
_LONG = pa.int64()
_TEXT = pa.string()
_REAL = pa.float64()
_BYTES = pa.binary()
SCHEMAS = {
    "quote_lines": {
        "line_id": _LONG,
        "file_name": _TEXT,
        "received_at": _TIMESTAMP,
        "line": _TEXT,
    },
    "quote_files": {
        "file_id": _LONG,
        "file_path": _TEXT,
        "received_at": _TIMESTAMP,
        "content": _BYTES,
    },
    "daily_bars": {"data": _TEXT, "bdi": _TEXT, "ticker": _TEXT}
    | dict.fromkeys(
        ["abertura", "maxima", "minima", "preco_fechamento", "volume"], _REAL
    ),
    "bar_csv_lines": {"line_id": _LONG, "file_name": _TEXT, "line": _TEXT},
    "broker_prices": {
        "row_id": _LONG,
        "cod_papel": _TEXT,
        "dt_pregao": _TEXT,
        "preco_medio": _REAL,
        "vl_fechamento": _TEXT,
    },
    "export_files": {"file_id": _LONG, "file_path": _TEXT, "content": _BYTES},
    "export_archives": {"archive_id": _LONG, "file_path": _TEXT, "content": _BYTES},
    "watchlist_docs": {"list_id": _LONG, "doc": _TEXT},
    "watchlist_requests": {
        "request_id": _LONG,
        "list_id": _LONG,
        "requested_at": _TIMESTAMP,
        "verb": _TEXT,
        "ticker": _TEXT,
    },
    "screen_settings": {
        "setting_id": _LONG,
        "trade_year": pa.int32(),
        "min_first_price": _REAL,
        "min_days": pa.int32(),
        "min_volume": _REAL,
        "top_n": pa.int32(),
    },
    "move_reviews": {
        "review_id": _LONG,
        "ticker": _TEXT,
        "trade_date": pa.date32(),
        "cause": _TEXT,
    },
}


def make_quote_line(
    ticker: str = "AAAA3", day: date | str = "20250102", close=1000, **overrides
) -> str:
    """Build a 245-character fixed-width record. Integers are zero-padded and strings are left-justified."""
    date_str = day if isinstance(day, str) else day.strftime("%Y%m%d")
    price = close if isinstance(close, int) else 1000
    layout = {
        "record_type": (2, "01"),
        "trade_date": (8, date_str),
        "bdi_code": (2, "02"),
        "ticker": (12, ticker),
        "market_type": (3, "010"),
        "issuer_name": (12, "AÇÃO SA"),
        "security_spec": (10, "ON"),
        "forward_term": (3, ""),
        "currency": (4, "R$"),
        **dict.fromkeys(["open", "high", "low", "avg_price"], (13, price)),
        "close": (13, close),
        **dict.fromkeys(["best_bid", "best_ask"], (13, price)),
        "trades": (5, 1),
        "quantity": (18, 100),
        "turnover": (18, price * 100),
        "strike": (13, 0),
        "strike_index": (1, "0"),
        "expiry": (8, "99991231"),
        "quote_factor": (7, 1),
        "strike_points": (13, 0),
        "isin": (12, ""),
        "distribution_no": (3, 100),
    }
    values = [
        (width, overrides.pop(name, default))
        for name, (width, default) in layout.items()
    ]
    line = "".join(
        f"{v:0{width}}" if isinstance(v, int) else v.ljust(width) for width, v in values
    )
    assert len(line) == 245 and not overrides
    return line


def make_line_rows(lines: Iterable[str | None], start: int = 1) -> list[tuple]:
    """Build ``quote_lines`` rows from raw lines."""
    return [
        (line_id, "day.txt", FIXED_TIMESTAMP, line)
        for line_id, line in enumerate(lines, start)
    ]


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows, using the named input table's schema."""
    schema = pa.schema(SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from rows, using the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_lines_df(spark, lines: Iterable[str | None], start: int = 1) -> DataFrame:
    """Build a ``quote_lines`` DataFrame from raw lines."""
    return make_df(spark, "quote_lines", make_line_rows(lines, start))


def write_table(
    data_dir: Path, table_name: str, rows: Iterable[tuple], part: str = "part-0"
) -> str:
    """Write rows to a Parquet part file of a table in ``data_dir``, and return the table's path."""
    path = data_dir / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path / f"{part}.parquet")
    return str(path)


def make_zip(
    members: Mapping[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Return the bytes of a ZIP archive containing the given members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_corrupt_zip(members: Mapping[str, bytes], corrupt_member: str) -> bytes:
    """Build a ZIP archive with one member's last byte altered, so its CRC check fails."""
    content = members[corrupt_member]
    return make_zip(members, zipfile.ZIP_STORED).replace(content, content[:-1] + b"?")


def make_parquet_bytes(**columns: list) -> bytes:
    """Return the bytes of a Parquet file containing the given columns."""
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def read_output_text(output_dir: Path | str) -> str:
    """Concatenate the text of all part files under ``output_dir``, sorted by path."""
    return "".join(
        part.read_text("utf-8") for part in sorted(Path(output_dir).rglob("part-*"))
    )


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered by name."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        if (path := data_dir / f"{table_name}.parquet").exists():
            connection.register(table_name, pq.read_table(path))
    return connection


def read_table_rows(data_dir: Path, table_name: str) -> list[tuple]:
    """Read a table in ``data_dir`` as a list of tuples."""
    return collect_rows(pq.read_table(data_dir / f"{table_name}.parquet"))


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect a DataFrame, Arrow table or iterable of rows into a list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        v.timestamp() if isinstance(v, datetime) else v
        for v in row
        if type(v) is not float
    ]
    return repr(exact_values), [
        f"{value + 0:.6e}" if type(value) is float else "" for value in row
    ]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected) -> None:
    """Assert that two results have the same rows in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that a result's column names, types and rows match those of a DuckDB query."""

    def get_column_types(table: pa.Table) -> list[tuple]:
        return [(field.name, field.type.id) for field in table.schema]

    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = pa.table(connection.sql(sql))
    assert get_column_types(actual_table) == get_column_types(
        expected
    ), f"{actual_table.schema}\n!=\n{expected.schema}"
    assert_same_rows(actual_table, expected)


@contextmanager
def settings(spark, values: Mapping[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_before_commit():
    """Simulate a load that crashes after writing all its data but before recording the commit."""

    def raise_interrupted(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("quotemill.filesystem.write_note", raise_interrupted)
        yield
