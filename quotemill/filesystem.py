"""Filesystem utilities for operations that Spark's readers and writers do not cover.

All operations use the Hadoop FileSystem API, so a path can be any URI the cluster can access.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from itertools import batched
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


class FileEntry(NamedTuple):
    """A file or directory and its Hadoop ``FileStatus``."""

    path: str
    is_folder: bool
    status: JavaObject

    @classmethod
    def of(cls, status: JavaObject) -> FileEntry:
        """Create an entry from a ``FileStatus``."""
        return cls(status.getPath().toString(), status.isDirectory(), status)

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]


def join(folder: str, *names: str) -> str:
    """Append components to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _hadoop_path(spark: SparkSession, *parts: JavaObject | str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(*parts)


def _resolve_filesystem(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _hadoop_path(spark, str(path))
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves identically on every node."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_path_prefix(spark: SparkSession, path: str) -> str:
    """Return a normalized prefix for path containment checks. The path need not exist."""
    scheme, _, location = qualify_path(spark, path).partition(":")
    return join(
        f"{scheme}:{os.path.realpath(location) if scheme == 'file' else location}", ""
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` if it exists or matches as a glob; otherwise raise ``FileNotFoundError``."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not fs.exists(hadoop_path) and not fs.globStatus(hadoop_path):
        raise FileNotFoundError(f"Input not found: {path}")
    return str(path)


def entries_in(spark: SparkSession, folder: str) -> Iterator[FileEntry]:
    """List a directory lazily. A missing path yields nothing, and a file yields its own entry."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    if fs.exists(hadoop_path):
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            yield FileEntry.of(statuses.next())


def list_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the name of each entry from :func:`entries_in`."""
    return (entry.name for entry in entries_in(spark, folder))


def glob_entries(spark: SparkSession, pattern: str) -> Iterator[FileEntry]:
    """Return the entries matching a glob pattern, fetching them lazily from the JVM."""
    fs, hadoop_path = _resolve_filesystem(spark, pattern)
    return map(FileEntry.of, fs.globStatus(hadoop_path) or ())


def write_lines(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    """Stream lines into a new text file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        for batch in batched(lines, 1000):
            stream.write("".join(f"{line}\n" for line in batch).encode("utf-8"))


def count_input_files(df: DataFrame) -> int:
    """Return the number of input files Spark has listed for a DataFrame."""
    return len(df._jdf.inputFiles())


def write_input_files(df: DataFrame, path: str) -> None:
    """Write a DataFrame's input file URIs to a new text file, directly from the JVM."""
    spark = df.sparkSession
    fs, hadoop_path = _resolve_filesystem(spark, path)
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uris = spark._jvm.scala.collection.JavaConverters.seqAsJavaList(input_files)
    with closing(fs.create(hadoop_path, False)) as stream:
        spark._jvm.org.apache.commons.io.IOUtils.writeLines(uris, "\n", stream, "UTF-8")


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    fs, target = _resolve_filesystem(spark, path)
    temp_path = _hadoop_path(spark, target.getParent(), f".{target.getName()}.draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if not fs.rename(temp_path, target):
        raise OSError(f"Could not create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file into a string."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_temp_dir(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a directory that is deleted on application exit. The path must not already exist.

    Returns a cleanup function that deletes the directory early.
    """
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return cleanup
