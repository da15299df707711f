"""Render ranked rows as text. A report is a row with ``row_count``, ``header`` and ``body``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    greatest,
    inline,
    length,
    lit,
    lpad,
    map_from_arrays,
    nullif,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from quotemill.functions.aggregates import collect_ordered_list
from quotemill.functions.numbers import two_decimals
from quotemill.operators.ranking import top
from quotemill.operators.screens import Screen

_LARGE_RETURN_WARNING = (
    "A large figure may come from a split, a corporate event, thin trading or a data error. "
    "Check days traded, volume, trade count and company notices before acting on it."
)


def _format_percent(col_name: str) -> Column:
    return coalesce(concat(two_decimals(col(col_name)), lit("%")), lit("n/a"))


def format_ranking_line() -> Column:
    """Format a row as ``TICKER: 12.34%``."""
    return concat("ticker", lit(": "), _format_percent("return_pct"))


def format_comparison_line() -> Column:
    """Format a row as ``TICKER: -40.00% -> 50.00% (delta 90.00%), volA=300, volB=200``."""
    return format_string(
        "%s: %s -> %s (delta %s), volA=%d, volB=%d",
        "ticker",
        _format_percent("return_pct_a"),
        _format_percent("return_pct_b"),
        _format_percent("delta_return"),
        "total_volume_a",
        "total_volume_b",
    )


def aggregate_report_body(line: Column) -> Column:
    """Concatenate a group's non-null lines in ``rank`` order; an empty string if there are none."""
    return array_join(collect_ordered_list(line, "rank"), "\n")


def format_report_text() -> Column:
    """Concatenate a report's header and body."""
    return concat_ws("\n\n", "header", nullif(col("body"), lit("")))


def render_reports(
    ranked: DataFrame, line: Column, title: Column, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Render one report per group, or one overall, from rows already limited to the top N."""
    header = format_string(
        "Top %d: %s.\n%s", "row_count", title, lit(_LARGE_RETURN_WARNING)
    )
    return (
        ranked.withColumn("_line", line)
        .groupBy(*group_keys)
        .agg(
            count("_line").cast("int").alias("row_count"),
            aggregate_report_body(col("_line")).alias("body"),
        )
        .select(*group_keys, "row_count", header.alias("header"), "body")
    )


def render_ranking_report(
    ranked: DataFrame, screen: Screen, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Render a ranking by return, with the screen criteria and group in the header."""
    title = concat_ws(
        ", ", lit(f"tickers by return ({screen.describe()})"), *group_keys
    )
    return render_reports(ranked, format_ranking_line(), title, group_keys)


def with_header_note(report: DataFrame, note: Column | str) -> DataFrame:
    """Append a line to a report's header."""
    return report.withColumn("header", concat_ws("\n", "header", lit(note)))


def render_comparison_report(
    ranked: DataFrame, label_a: str, label_b: str
) -> DataFrame:
    """Render a report of the largest changes in return between two labelled periods."""
    title = lit(f"largest changes in return from {label_a} (A) to {label_b} (B)")
    return render_reports(ranked, format_comparison_line(), title)


def render_reports_by_screen(
    stats: DataFrame, screens: Mapping[str, Screen], top_n: int
) -> DataFrame:
    """Render one ranking report per ``trade_year`` and screen, even if no ticker passes."""
    # Keep failing tickers with a null return, so they rank last and produce no report line.
    screen_results = [
        struct(
            lit(name).alias("screen"),
            when(screen.passes(), col("return_pct")).alias("return_pct"),
        )
        for name, screen in screens.items()
    ]
    group_keys = ["trade_year", "screen"]
    candidates = stats.select("trade_year", "ticker", inline(array(*screen_results)))
    descriptions = map_from_arrays(
        lit(list(screens)), lit([screen.describe() for screen in screens.values()])
    )
    title = format_string(
        "tickers by return (%s), %d", descriptions[col("screen")], "trade_year"
    )
    line = when(col("return_pct").isNotNull(), format_ranking_line())
    return render_reports(
        top(candidates, top_n, within=group_keys), line, title, group_keys
    )


def render_table_report(
    ranked: DataFrame, title: str, sort_keys: Sequence[str]
) -> DataFrame:
    """Render a single report showing all columns of a ranking as an aligned text table."""
    column_names = ranked.columns
    cells = [coalesce(col(name).cast("string"), lit("n/a")) for name in column_names]
    widths = [
        greatest(F.max(length(c)), lit(len(name)))
        for name, c in zip(column_names, cells)
    ]
    table = ranked.agg(
        collect_ordered_list(array(*cells), *sort_keys).alias("cells"),
        array(*widths).alias("widths"),
    )
    lines = transform(
        array_prepend("cells", lit(column_names)),
        lambda row: array_join(
            zip_with(row, "widths", lambda c, w: lpad(c, w, " ")), " | "
        ),
    )
    return table.select(
        size("cells").alias("row_count"),
        lit(f"{title}.\n{_LARGE_RETURN_WARNING}").alias("header"),
        array_join(lines, "\n").alias("body"),
    )
