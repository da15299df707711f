"""Run a predefined corpus query on a data directory and write the result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quotemill.llm import queries
from quotemill.session import build_session
from quotemill.sinks.files import write_parquet
from quotemill.sinks.guard import protecting


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    available_queries = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser(
        prog="python -m quotemill.llm", description=__doc__
    )
    parser.add_argument("query", choices=available_queries)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"quotemill {args.query}")
    with protecting([args.data_dir]):
        result = available_queries[args.query](spark, args.data_dir)
        write_parquet(result, args.output_dir).show()


if __name__ == "__main__":
    main()
