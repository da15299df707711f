"""The fixed-width record layout of the exchange's daily quote files."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum

HEADER_TYPE = "00"
QUOTE_TYPE = "01"
TRAILER_TYPE = "99"
RECORD_LENGTH = 245

CASH_MARKET = "010"
OPTION_MARKETS = ("070", "080")


class FieldKind(Enum):
    """The logical type of a field, which determines how it is parsed."""

    TEXT = "text"
    TICKER = "ticker"
    DATE = "date"
    COUNT = "count"
    MONEY = "money"
    EXACT_MONEY = "exact money"


@dataclass(frozen=True)
class Field:
    """A field at character positions ``start`` to ``end`` (1-based, inclusive)."""

    name: str
    start: int
    end: int
    kind: FieldKind
    implied_decimals: int = 2

    @property
    def width(self) -> int:
        return self.end - self.start + 1

    @property
    def numeric(self) -> bool:
        return self.kind in (FieldKind.COUNT, FieldKind.MONEY, FieldKind.EXACT_MONEY)


# Quote record fields, with the order and positions defined by the exchange.
QUOTE_LAYOUT = (
    Field("record_type", 1, 2, FieldKind.TEXT),
    Field("trade_date", 3, 10, FieldKind.DATE),
    Field("bdi_code", 11, 12, FieldKind.TEXT),
    Field("ticker", 13, 24, FieldKind.TICKER),
    Field("market_type", 25, 27, FieldKind.TEXT),
    Field("issuer_name", 28, 39, FieldKind.TEXT),
    Field("security_spec", 40, 49, FieldKind.TEXT),
    Field("forward_term", 50, 52, FieldKind.TEXT),
    Field("currency", 53, 56, FieldKind.TEXT),
    Field("open", 57, 69, FieldKind.MONEY),
    Field("high", 70, 82, FieldKind.MONEY),
    Field("low", 83, 95, FieldKind.MONEY),
    Field("avg_price", 96, 108, FieldKind.MONEY),
    Field("close", 109, 121, FieldKind.MONEY),
    Field("best_bid", 122, 134, FieldKind.MONEY),
    Field("best_ask", 135, 147, FieldKind.MONEY),
    Field("trades", 148, 152, FieldKind.COUNT),
    Field("quantity", 153, 170, FieldKind.COUNT),
    Field("turnover", 171, 188, FieldKind.EXACT_MONEY),
    Field("strike", 189, 201, FieldKind.MONEY),
    Field("strike_index", 202, 202, FieldKind.TEXT),
    Field("expiry", 203, 210, FieldKind.TEXT),
    Field("quote_factor", 211, 217, FieldKind.COUNT),
    Field("strike_points", 218, 230, FieldKind.MONEY),
    Field("isin", 231, 242, FieldKind.TEXT),
    Field("distribution_no", 243, 245, FieldKind.COUNT),
)

# Trailer field holding the file's total line count, including the header and trailer.
DECLARED_COUNT = Field("declared_count", 32, 42, FieldKind.COUNT)

FIELDS = {field.name: field for field in QUOTE_LAYOUT}
NUMERIC_FIELDS = tuple(field.name for field in QUOTE_LAYOUT if field.numeric)
PRICE_FIELDS = ("open", "high", "low", "avg_price", "close", "best_bid", "best_ask")
BAR_PRICES = ("open", "high", "low", "close")

# Number of characters before the first numeric field.
LEADING_TEXT_LENGTH = FIELDS[NUMERIC_FIELDS[0]].start - 1


def quote_prefixes(years: Iterable[int] = ()) -> list[str]:
    """Return the line prefixes matching quotes in ``years``, or all quotes if it is empty."""
    return [f"{QUOTE_TYPE}{year:04d}" for year in years] or [QUOTE_TYPE]
