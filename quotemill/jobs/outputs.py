"""Output helpers shared across jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quotemill.filesystem import join
from quotemill.jobs import Result
from quotemill.sinks.files import write_csv, write_json_lines, write_reports
from quotemill.sources.quote_files import unpack_files
from quotemill.workspace import checkpoint

log = logging.getLogger(__name__)

_MAX_LOGGED_ERRORS = 3


def publish_ranking(
    ranked: DataFrame,
    render: Callable[[DataFrame], DataFrame],
    output_dir: str | None,
    group_cols: Sequence[str] = (),
) -> Result:
    """Checkpoint and render a top-N ranking, optionally writing ``ranking`` and ``report``."""
    # The rows are already limited to the top N, so they fit in one small file.
    ranked = checkpoint(ranked.repartition(1).sortWithinPartitions(*group_cols, "rank"))
    report = render(ranked)
    if output_dir is not None:
        write_csv(ranked, join(output_dir, "ranking"))
        report_keys = [name for name in group_cols if name in report.columns]
        write_reports(report, join(output_dir, "report"), report_keys)
    return Result(ranked, report)


def report_metrics(
    spark: SparkSession, metrics: Mapping[str, float | None], path: str
) -> None:
    """Log a run's summary metrics and write them as a single JSON object."""
    log.info("%s: %s", path, dict(metrics))
    metric_cols = [lit(value).alias(name) for name, value in metrics.items()]
    write_json_lines(spark.range(1, numPartitions=1).select(*metric_cols), path)


def report_errors(errors: DataFrame, path: str, label: str) -> None:
    """Write a job's skipped records as JSON Lines, and log a warning if there are any."""
    write_json_lines(errors, path)
    examples = errors.sparkSession.read.text(path).take(_MAX_LOGGED_ERRORS)
    if examples:
        log.warning(
            "%s are listed in %s, such as %s",
            label,
            path,
            " ".join(r[0] for r in examples),
        )


def read_quote_lines(
    files: DataFrame, output_dir: str, years: Sequence[int] = ()
) -> DataFrame:
    """Read raw lines from quote files, reporting files that fail under ``unreadable``."""
    unpacked = unpack_files(files, years)
    report_unreadable(unpacked.unreadable(), output_dir)
    return unpacked.lines


def report_unreadable(errors: DataFrame, output_dir: str) -> None:
    """Report quote files that yielded no lines under ``unreadable``."""
    report_errors(errors, join(output_dir, "unreadable"), "Unreadable files")
