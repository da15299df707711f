"""End-to-end jobs that read input paths and write outputs. Each is also a CLI subcommand.

A job writes to fixed subdirectories of its ``output_dir``, and a rerun overwrites only those.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import wraps
from typing import NamedTuple

from pyspark.sql import DataFrame

from quotemill.sinks.guard import protecting


class Result(NamedTuple):
    """A job's main output DataFrame and optional report."""

    rows: DataFrame
    report: DataFrame | None = None


def job[**P](function: Callable[P, Result]) -> Callable[P, Result]:
    """Prevent a job from overwriting its inputs (arguments named ``input_*`` or ``*_path``)."""
    signature = inspect.signature(function)
    input_params = [
        n for n in signature.parameters if n.startswith("input_") or n.endswith("_path")
    ]

    @wraps(function)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> Result:
        bound_args = signature.bind(*args, **kwargs).arguments
        with protecting(
            str(bound_args[name]) for name in input_params if bound_args.get(name)
        ):
            return function(*args, **kwargs)

    return wrapper
