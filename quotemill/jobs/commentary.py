"""Jobs that generate LLM commentary on reports.

``model`` is a model served by the chat-completions endpoint at ``url``, or 'echo' for a dry run.
Without a model, no requests are sent: prompts are saved for manual use and marked 'skipped'.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from quotemill.filesystem import join
from quotemill.jobs import Result, bars, ingestion, job
from quotemill.models import commentary
from quotemill.operators import compare, reports, settings
from quotemill.operators.screens import ACTIVE, COMPARABLE, LIQUID
from quotemill.operators.stats import compute_yearly_stats
from quotemill.sinks.files import write_csv, write_parquet, write_reports
from quotemill.sources.quotes import read_valid_quotes
from quotemill.sources.reports import read_reports
from quotemill.sources.tables import read_parquet
from quotemill.workspace import checkpoint

_MAX_COMMENT_TOKENS = {"ranking": 200, "movers": 300}


def generate_report_comments(
    reports_df: DataFrame,
    model: commentary.Model | None,
    output_dir: str,
    language: str = "English",
    **request_options: float,
) -> DataFrame:
    """Write ``prompts`` for the reports, then generate and write the model's ``comments``.

    ``reports_df`` must have ``report_id``, ``report`` and ``max_tokens`` columns. Prompts are
    written before the first model call, so a failure cannot lose a report.
    """
    instruction = lit(commentary.INSTRUCTION.format(language))
    prompts = reports_df.withColumn("prompt", concat_ws("\n\n", instruction, "report"))
    prompts = write_parquet(prompts, join(output_dir, "prompts"))
    comments = commentary.generate_comments(prompts, model, **request_options)
    comments = write_parquet(comments, join(output_dir, "comments"))
    return prompts.drop("prompt", "max_tokens").join(comments, "report_id")


@job
def comment(
    spark: SparkSession,
    reports_path: str,
    output_dir: str,
    *,
    url: str | None = None,
    model: str | None = None,
    max_tokens: int = 300,
    language: str = "English",
) -> Result:
    """Write LLM commentary for each report in a directory, whichever job produced it."""
    client = commentary.resolve_model(model, url)
    reports_df = read_reports(spark, reports_path).withColumn(
        "max_tokens", lit(max_tokens)
    )
    return Result(generate_report_comments(reports_df, client, output_dir, language))


@job
def model_commentary(
    spark: SparkSession,
    lines_path: str,
    output_dir: str,
    year_a: int,
    year_b: int,
    *,
    bars_path: str | None = None,
    url: str | None = None,
    model: str | None = None,
    max_tokens: int = 300,
    language: str = "English",
) -> Result:
    """Render the standard ranking and comparison reports, and write LLM commentary for them."""
    client = commentary.resolve_model(model, url)

    def to_prompt_input(report: DataFrame, *id_parts: Column | str) -> DataFrame:
        return report.select(
            concat_ws("-", *id_parts), reports.format_report_text(), lit(max_tokens)
        )

    stats = checkpoint(compute_yearly_stats(read_valid_quotes(spark, lines_path)))
    rankings = reports.render_reports_by_screen(
        stats, {"active": ACTIVE, "liquid": LIQUID}, 10
    )
    movers = compare.top_movers(
        compare.compare_years(COMPARABLE.apply(stats), year_a, year_b)
    )
    prompt_inputs = [
        to_prompt_input(rankings, "screen", "trade_year"),
        to_prompt_input(
            reports.render_comparison_report(movers, str(year_a), str(year_b)),
            lit("movers"),
        ),
    ]
    if bars_path is not None:
        cross_year_result = bars.cross_year_ranking(
            spark, bars_path, bars_path, year_a=year_a, year_b=year_b
        )
        prompt_inputs += [
            to_prompt_input(
                bars.top_returns(spark, bars_path).report, lit("bars-highest")
            ),
            to_prompt_input(
                bars.bottom_returns(spark, bars_path).report, lit("bars-lowest")
            ),
            to_prompt_input(cross_year_result.report, lit("bars-cross-year")),
        ]
    reports_df = reduce(DataFrame.union, prompt_inputs).toDF(
        "report_id", "report", "max_tokens"
    )
    return Result(generate_report_comments(reports_df, client, output_dir, language))


@job
def archives_to_commentary(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    year_a: int,
    year_b: int,
    *,
    settings_path: str | None = None,
    min_first_price: float | None = None,
    min_days: int | None = None,
    min_volume: float | None = None,
    top_n: int | None = None,
    url: str | None = None,
    model: str | None = None,
    language: str = "English",
    packed: bool = False,
) -> Result:
    """Build ranking and two-year top movers reports from quote archives, with LLM commentary.

    Each row of the table at ``settings_path`` defines a set of thresholds. If it is omitted, the
    threshold arguments are used as setting 0. The ``listed`` tickers and the ``reports`` are
    partitioned by setting and kind.
    """
    client = commentary.resolve_model(model, url)
    if settings_path is None:
        setting_values = 0, year_b, min_first_price, min_days, min_volume, top_n
        settings_df = (
            spark.range(1, numPartitions=1)
            .select(*map(lit, setting_values))
            .toDF(*settings.SETTING_FIELDS)
        )
    else:
        settings_df = read_parquet(spark, settings_path)
    ingestion.files_to_lines(
        spark, input_path, output_dir, only_archives=True, packed=packed
    )
    stats = checkpoint(
        compute_yearly_stats(read_valid_quotes(spark, join(output_dir, "lines")))
    )
    ranked_df, rendered_df = settings.render_reports_by_setting(
        stats, settings_df, year_a, year_b
    )

    keys, kind = ["setting_id", "kind"], col("kind")
    sorted_df = ranked_df.repartition(*keys).sortWithinPartitions(*keys, "rank")
    write_csv(sorted_df, join(output_dir, "listed"), keys)
    write_reports(rendered_df, join(output_dir, "reports"), keys)
    max_tokens = coalesce(
        *(when(kind == name, n) for name, n in _MAX_COMMENT_TOKENS.items())
    )
    report_cols = {
        "report_id": concat_ws("-", *keys),
        "report": reports.format_report_text(),
    }
    reports_df = rendered_df.withColumns(report_cols | {"max_tokens": max_tokens})
    commentary_df = generate_report_comments(reports_df, client, output_dir, language)
    return Result(
        commentary_df.select(*keys, "row_count", "body", "comment"), rendered_df
    )
