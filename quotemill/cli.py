"""Command-line interface. Each job is a subcommand with arguments derived from its signature."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import SparkSession

from quotemill import jobs, plans, streaming
from quotemill.filesystem import entries_in, join
from quotemill.jobs import Result
from quotemill.operators.reports import format_report_text
from quotemill.session import build_session
from quotemill.sinks.files import write_parquet
from quotemill.sinks.guard import protecting
from quotemill.workspace import keeping_outputs


def _discover_public_functions(package: ModuleType) -> dict[str, Callable]:
    modules = pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function)
        and function.__module__ == module.name
        and name[0] != "_"
    }


def get_predefined_queries() -> dict[str, Callable]:
    """Return the queries in :mod:`quotemill.plans`, keyed by name."""
    return {
        name: function
        for name, function in _discover_public_functions(plans).items()
        if not function.__module__.endswith(("_sql", ".inputs"))
    }


def query(
    spark: SparkSession, name: str, data_dir: str, *, output_dir: str | None = None
) -> Result:
    """Run a predefined query on a data directory.

    If ``output_dir`` is set, the result is written there as Parquet under the query's name, along
    with all outputs of the underlying job. An existing store or stream there is resumed.
    """
    queries = get_predefined_queries()
    if name not in queries:
        raise ValueError(
            f"Unknown query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    table_paths = [
        path for path, *_ in entries_in(spark, data_dir) if path.endswith(".parquet")
    ]
    with protecting(table_paths), keeping_outputs(output_dir):
        result_df = queries[name](spark, data_dir)
        return Result(
            write_parquet(result_df, join(output_dir, name))
            if output_dir
            else result_df
        )


def discover_commands() -> dict[str, Callable[..., Result]]:
    """Map command names to the functions that take ``spark`` and return a ``Result``."""
    candidates = (
        _discover_public_functions(jobs)
        | _discover_public_functions(streaming)
        | {"query": query}
    )
    return {
        name.replace("_", "-"): function
        for name, function in sorted(candidates.items())
        if "spark" in (hints := typing.get_type_hints(function))
        and hints["return"] is Result
    }


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="quotemill", description="Spark jobs for exchange quotes"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in discover_commands().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter, hints[parameter.name])
        subparser.add_argument(
            "--show", type=int, default=20, help="rows or reports to print"
        )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, hint
) -> None:
    arg_type = next(iter(typing.get_args(hint)), hint)
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
    elif arg_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        parser.add_argument(
            flag, type=arg_type, default=parameter.default, help="default %(default)s"
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and print its report, or its first rows if it has no report."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    show_limit = arguments.pop("show")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"quotemill {job.__name__}"
    )
    try:
        result_df, report = job(spark, **arguments)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        print(f"quotemill: {error}", file=sys.stderr)
        return 1
    if report is None:
        result_df.show(show_limit, truncate=False)
    else:
        print(
            "\n\n".join(
                text for (text,) in report.select(format_report_text()).take(show_limit)
            )
        )
    return 0
