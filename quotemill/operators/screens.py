"""Screening filters that exclude illiquid and mispriced tickers from rankings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, when

from quotemill.functions.numbers import is_finite
from quotemill.operators.ranking import top


@dataclass(frozen=True)
class Screen:
    """Filter criteria for ticker statistics. None disables a threshold; null statistics fail."""

    min_first_price: float | None = None
    min_days: int | None = None
    min_volume: float | None = None
    positive: tuple[str, ...] = ()

    def _minimums(self) -> dict[str, float]:
        minimums = {
            "first_price": self.min_first_price,
            "days_count": self.min_days,
            "total_volume": self.min_volume,
        }
        return {name: value for name, value in minimums.items() if value is not None}

    def passes(self) -> Column:
        """Return a non-null boolean column that is true when a row meets all criteria."""
        conditions = [col(name) >= value for name, value in self._minimums().items()]
        conditions += [col(name) > 0 for name in self.positive]
        return coalesce(reduce(and_, conditions, lit(True)), lit(False))

    def apply(self, stats: DataFrame) -> DataFrame:
        """Filter ``stats`` to the rows that pass this screen."""
        return stats.filter(self.passes())

    def describe(self) -> str:
        """Format the criteria as text for a report header."""
        conditions = [
            f"{name} >= {value:.15g}" for name, value in self._minimums().items()
        ]
        conditions += [f"{name} > 0" for name in self.positive]
        return ", ".join(conditions) or "no thresholds"


UNSCREENED = Screen()
# Actively traded tickers, including penny stocks.
ACTIVE = Screen(
    min_days=10, min_volume=1, positive=("first_price", "last_price", "total_trades")
)
# Excludes penny stocks, illiquid tickers and tickers without a positive last price.
LIQUID = Screen(
    min_first_price=1.0, min_days=10, min_volume=100, positive=("last_price",)
)
# For period comparisons, where a price drop to zero is meaningful and must not be filtered out.
COMPARABLE = Screen(min_first_price=1.0, min_days=10, min_volume=100)

_SINGLE_CRITERION_SCREENS = {
    "priced_start": Screen(positive=("first_price",)),
    "min_first_price": Screen(min_first_price=LIQUID.min_first_price),
    "priced_end": Screen(positive=("last_price",)),
    "min_days": Screen(min_days=LIQUID.min_days),
    "any_trades": Screen(positive=("total_trades",)),
    "any_volume": Screen(min_volume=ACTIVE.min_volume),
    "min_volume": Screen(min_volume=LIQUID.min_volume),
}


def drop_non_finite(df: DataFrame, metric: str = "return_pct") -> DataFrame:
    """Drop the rows whose ``metric`` is null, NaN or infinite."""
    return df.filter(is_finite(col(metric)))


def screened_top(
    stats: DataFrame, screen: Screen, top_n: int = 10, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top tickers by return among those passing ``screen``, overall or per group."""
    return top(drop_non_finite(screen.apply(stats)), top_n, within=within)


def build_screen_result_columns() -> list[Column]:
    """Build pass/fail flags for the three standard screens and an array of failed criteria."""
    failed_criteria = [
        when(~screen.passes(), name)
        for name, screen in _SINGLE_CRITERION_SCREENS.items()
    ]
    return [
        ACTIVE.passes().alias("passes_active"),
        LIQUID.passes().alias("passes_liquid"),
        COMPARABLE.passes().alias("passes_comparable"),
        array_compact(array(*failed_criteria)).alias("failed_tests"),
    ]
