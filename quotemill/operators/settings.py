"""Rank tickers for many saved threshold settings at once.

Each setting has the ``SETTING_FIELDS`` columns, with nulls falling back to defaults. A NaN
threshold or a ``top_n`` below 1 yields no tickers. Settings that resolve to the same screen are
evaluated once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    format_string,
    lit,
)

from quotemill.operators import compare, reports
from quotemill.operators.joins import join_on_coarse_keys
from quotemill.operators.ranking import top
from quotemill.operators.screens import LIQUID, drop_non_finite
from quotemill.workspace import checkpoint

SETTING_FIELDS = (
    "setting_id",
    "trade_year",
    "min_first_price",
    "min_days",
    "min_volume",
    "top_n",
)

_STAT_BY_THRESHOLD = {
    "min_first_price": "first_price",
    "min_days": "days_count",
    "min_volume": "total_volume",
}
_SCREEN_KEYS = ["trade_year", *_STAT_BY_THRESHOLD]
_MOVER_METRICS = ("return_pct_a", "return_pct_b", "total_volume_a", "total_volume_b")


def sweep_settings(
    stats: DataFrame, settings: DataFrame, default_year: int, default_top_n: int = 10
) -> DataFrame:
    """Return each setting's top tickers by return in yearly ``stats``, with ``passed_count``."""
    candidates = drop_non_finite(stats).filter(col("last_price") > 0)
    resolved_settings = _with_defaults(settings, default_year, default_top_n)
    return _rank_top_by_setting(candidates, resolved_settings, [""], ["return_pct"])


def render_reports_by_setting(
    stats: DataFrame, settings: DataFrame, year_a: int, year_b: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ranked tickers and two reports per setting, including empty reports.

    The 'ranking' report covers the setting's year, which defaults to ``year_b``. The 'movers'
    report lists the largest changes in return between the two years, among tickers that pass the
    screen in both.
    """
    ranking_settings = _with_defaults(settings, year_b, 10)
    mover_settings = _with_defaults(
        settings.withColumn("trade_year", lit(year_b)), year_b, 20
    )
    return_changes = compare.movers(compare.compare_years(stats, year_a, year_b))
    return_changes = return_changes.withColumn("trade_year", lit(year_b))
    metrics = ["abs_delta", "delta_return", *_MOVER_METRICS]
    movers = _rank_top_by_setting(return_changes, mover_settings, ["_a", "_b"], metrics)
    movers = movers.withColumns(
        {"kind": lit("movers"), "line": reports.format_comparison_line()}
    )
    rankings = sweep_settings(stats, ranking_settings, year_b)
    rankings = rankings.withColumns(
        {"kind": lit("ranking"), "line": reports.format_ranking_line()}
    )
    ranked_tickers = checkpoint(rankings.unionByName(movers, allowMissingColumns=True))

    criteria_template = ", ".join(
        f"{statistic} >= %s" for statistic in _STAT_BY_THRESHOLD.values()
    )
    movers_title = f"largest changes in return from {year_a} (A) to {year_b} (B) ({criteria_template})"
    titles = create_map(
        lit("ranking"),
        format_string(
            f"tickers by return in %d ({criteria_template}, last_price > 0)",
            *_SCREEN_KEYS,
        ),
        lit("movers"),
        format_string(movers_title, *_STAT_BY_THRESHOLD),
    )
    report_keys = ["setting_id", "kind"]
    all_reports = ranking_settings.select(
        "setting_id", explode(titles).alias("kind", "title")
    )
    lines = all_reports.join(ranked_tickers, report_keys, "left")
    rendered = reports.render_reports(
        lines, col("line"), col("title"), [*report_keys, "title"]
    )
    return ranked_tickers.drop("line"), checkpoint(rendered.drop("title"))


def _with_defaults(settings: DataFrame, year: int, top_n: int) -> DataFrame:
    defaults = {"trade_year": year, "top_n": top_n} | {
        n: getattr(LIQUID, n) for n in _STAT_BY_THRESHOLD
    }
    return settings.withColumns(
        {n: coalesce(n, lit(value)) for n, value in defaults.items()}
    )


def _rank_top_by_setting(
    candidates: DataFrame,
    settings: DataFrame,
    suffixes: Sequence[str],
    metrics: Sequence[str],
) -> DataFrame:
    """Apply each setting's thresholds for all column ``suffixes``, then rank by ``metrics[0]``."""
    settings = settings.filter(col("top_n") > 0)
    setting_count, max_top_n = settings.agg(count("*"), F.max("top_n")).first()
    screens = settings.select(*_SCREEN_KEYS).distinct()
    candidates = checkpoint(candidates)
    # Spark orders NaN above every number, so no number meets a NaN threshold.
    conditions = (
        f"{name}{suffix} >= {threshold}"
        for threshold, name in _STAT_BY_THRESHOLD.items()
        for suffix in suffixes
    )
    screened = (
        join_on_coarse_keys(
            candidates, screens, setting_count, ["trade_year"], "ticker"
        )
        .filter(" AND ".join(conditions))
        .select(*_SCREEN_KEYS, "ticker", *metrics)
    )
    passed_counts = screened.groupBy(*_SCREEN_KEYS).agg(
        count("*").alias("passed_count")
    )
    return (
        top(screened, max_top_n or 0, metrics[0], _SCREEN_KEYS)
        .join(passed_counts, _SCREEN_KEYS)
        .join(settings, _SCREEN_KEYS)
        .filter(col("rank") <= col("top_n"))
        .select("setting_id", "rank", "ticker", *metrics, "passed_count")
    )
