"""Prevent jobs from overwriting their inputs or anything other than previous output."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import chain

from pyspark.sql import SparkSession

from quotemill import filesystem

# Entries allowed in an output folder: part files, markers, staging data, and subfolders for
# partitions and converted files.
_OUTPUT_FILE_PATTERN = re.compile(r"part-\d{5,}[-.].*|_SUCCESS|\..*\.(crc|draft)")
_STAGING_FOLDER_PATTERN = re.compile(r"_temporary|\.spark-staging-.*")
_OUTPUT_FOLDER_PATTERN = re.compile(r"\w+=.*|(-?\d+|[0-9a-f]{32})-[\w-]*")

_protected_input_paths: ContextVar[tuple[str, ...]] = ContextVar("inputs", default=())


@contextmanager
def protecting(inputs: Iterable[str]) -> Iterator[None]:
    """Within this context, reject output paths that equal, contain or are under an input path."""
    token = _protected_input_paths.set((*_protected_input_paths.get(), *inputs))
    try:
        yield
    finally:
        _protected_input_paths.reset(token)


def check_no_input_overlap(spark: SparkSession, path: str) -> None:
    """Raise ``ValueError`` if ``path`` overlaps a protected input path."""
    glob_patterns = (
        input_path
        for input_path in _protected_input_paths.get()
        if set(input_path) & set("*?[{")
    )
    matched_paths = (
        entry.path
        for pattern in glob_patterns
        for entry in filesystem.glob_entries(spark, pattern)
    )
    output_prefix = filesystem.to_path_prefix(spark, path)
    for input_path in chain(_protected_input_paths.get(), matched_paths):
        input_prefix = filesystem.to_path_prefix(spark, input_path)
        if output_prefix.startswith(input_prefix) or input_prefix.startswith(
            output_prefix
        ):
            raise ValueError(
                f"The output {path} overlaps the input {input_path}; choose a new folder"
            )


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` overlaps a protected input or holds anything other than previous output."""
    check_no_input_overlap(spark, path)
    if (
        unexpected_path := next(_find_unexpected_entries(spark, path), None)
    ) is not None:
        raise FileExistsError(
            f"{path} is not just an earlier output: it holds {unexpected_path}"
        )


def _find_unexpected_entries(spark: SparkSession, folder: str) -> Iterator[str]:
    for entry in filesystem.entries_in(spark, folder):
        if entry.is_folder and _OUTPUT_FOLDER_PATTERN.fullmatch(entry.name):
            yield from _find_unexpected_entries(spark, entry.path)
        elif not (
            _STAGING_FOLDER_PATTERN if entry.is_folder else _OUTPUT_FILE_PATTERN
        ).fullmatch(entry.name):
            yield entry.path
