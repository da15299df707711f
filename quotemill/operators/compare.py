"""Compare ticker statistics between periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    trunc,
    when,
)

from quotemill.functions.aggregates import total
from quotemill.operators.ranking import top
from quotemill.operators.screens import Screen, drop_non_finite
from quotemill.operators.stats import STAT_COLUMNS, compute_period_stats
from quotemill.workspace import checkpoint

SIDES = ("a", "b")


def suffix_stat_columns(stats: DataFrame, label: str) -> DataFrame:
    """Append ``_<label>`` to the name of every statistic column."""
    return stats.withColumnsRenamed({name: f"{name}_{label}" for name in STAT_COLUMNS})


def build_rename_map(label_a: str, label_b: str) -> dict[str, str]:
    """Build a column rename map that replaces the a and b suffixes with period labels."""
    if label_a.lower() == label_b.lower():
        raise ValueError(
            f"The two periods need distinct labels, not {label_a!r} and {label_b!r}"
        )
    labels = dict(zip(SIDES, (label_a, label_b)))
    return {
        f"{name}_{side}": f"{name}_{labels[side]}"
        for side in SIDES
        for name in STAT_COLUMNS
    }


def presence_flags() -> list[Column]:
    """Build the ``present_in_a`` and ``present_in_b`` flags from both sides' statistics."""
    return [
        col(f"first_price_{side}").isNotNull().alias(f"present_in_{side}")
        for side in SIDES
    ]


def delta_columns() -> list[Column]:
    """Build the b-minus-a deltas. A missing side has a null return and zero volume and days."""

    def count_delta(name: str) -> Column:
        return coalesce(f"{name}_b", lit(0)) - coalesce(f"{name}_a", lit(0))

    return [
        (col("return_pct_b") - col("return_pct_a")).alias("delta_return"),
        count_delta("total_volume").alias("delta_volume"),
        count_delta("days_count").alias("delta_days"),
    ]


def compare_periods(stats_a: DataFrame, stats_b: DataFrame) -> DataFrame:
    """Full outer join two statistics tables, adding presence flags and deltas.

    All non-statistic columns are join keys. Screen both sides first: "present" then means
    "passed the screen".
    """
    join_keys = [name for name in stats_a.columns if name not in STAT_COLUMNS]
    joined = suffix_stat_columns(stats_a, "a").join(
        suffix_stat_columns(stats_b, "b"), join_keys, "full"
    )
    return joined.select("*", *presence_flags(), *delta_columns())


def compare_years(stats: DataFrame, year_a: int, year_b: int) -> DataFrame:
    """Compare two years as in :func:`compare_periods`, evaluating ``stats`` only once."""
    trade_year = col("trade_year")
    agg_exprs = [
        F.max(when(trade_year == year, col(name))).alias(f"{name}_{side}")
        for side, year in zip(SIDES, (year_a, year_b))
        for name in STAT_COLUMNS
    ]
    pivoted = (
        stats.filter(trade_year.isin(year_a, year_b)).groupBy("ticker").agg(*agg_exprs)
    )
    return pivoted.select("*", *presence_flags(), *delta_columns())


def movers(comparison: DataFrame) -> DataFrame:
    """Filter a comparison to rows with a finite ``delta_return`` and add ``abs_delta``."""
    valid_df = drop_non_finite(comparison, "delta_return")
    return valid_df.withColumn("abs_delta", F.abs("delta_return"))


def top_movers(comparison: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` tickers with the largest absolute change in return."""
    return top(movers(comparison), top_n, "abs_delta")


def compare_quarters(quotes: DataFrame, screen: Screen) -> DataFrame:
    """Compare each calendar quarter (side b) with the previous quarter, where both have quotes."""
    keys = ["quarter_start", "ticker"]
    next_quarter = add_months("quarter_start", 3)
    stats = checkpoint(
        compute_period_stats(
            quotes.withColumn("quarter_start", trunc("trade_date", "quarter")), keys
        )
    )
    quarters = stats.select("quarter_start").distinct()
    comparable_quarters = quarters.intersect(quarters.select(next_quarter))
    eligible = screen.apply(stats)
    comparison = compare_periods(
        eligible.withColumn("quarter_start", next_quarter), eligible
    )
    # Safe to broadcast: four-digit years span fewer than 40,000 quarters.
    return comparison.join(broadcast(comparable_quarters), "quarter_start", "left_semi")


def churn(stats: DataFrame, year_a: int, year_b: int, screen: Screen) -> DataFrame:
    """Count tickers by their state in two years: 'absent', 'screened_out' or 'passed'."""
    trade_year = col("trade_year")
    agg_exprs = []
    for side, year in zip(SIDES, (year_a, year_b)):
        passed = bool_or(when(trade_year == year, screen.passes()))
        state = when(passed, "passed").when(~passed, "screened_out").otherwise("absent")
        volume = F.max(when(trade_year == year, col("total_volume")))
        agg_exprs += [state.alias(f"state_{side}"), volume.alias(f"volume_{side}")]
    return (
        stats.filter(trade_year.isin(year_a, year_b))
        .groupBy("ticker")
        .agg(*agg_exprs)
        .groupBy("state_a", "state_b")
        .agg(
            count("*").alias("ticker_count"),
            total("volume_a").alias("volume_a"),
            total("volume_b").alias("volume_b"),
        )
    )
