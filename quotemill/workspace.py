"""Scratch space and checkpoints on shared cluster storage, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quotemill import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)
_output_root: ContextVar[str | None] = ContextVar("folder for outputs", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    folder = Path(tempfile.gettempdir(), f"quotemill-{uuid.uuid4().hex}")
    filesystem.create_temp_dir(spark, f"file:{folder}")
    sc.setCheckpointDir(f"file:{folder}")
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a subfolder of the shared folder, removed when its scope or the application ends."""
    folder = filesystem.join(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")
    cleanup = filesystem.create_temp_dir(spark, folder)
    if scope := _scratch_scope.get():
        scope.callback(cleanup)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so long-running streams don't accumulate them."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def get_output_folder(spark: SparkSession, name: str) -> str:
    """Return a built-in query's output path: under the output root if set, else in scratch space."""
    root = _output_root.get()
    return filesystem.join(root, name) if root else create_scratch_folder(spark, name)


@contextmanager
def keeping_outputs(folder: str | None) -> Iterator[None]:
    """Use ``folder``, if given, as the root for :func:`get_output_folder` within the block."""
    token = _output_root.set(folder)
    try:
        yield
    finally:
        _output_root.reset(token)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder to avoid recomputing a result that is reused."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def store(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in a scratch folder and read it back.

    Unlike a checkpoint, the table is compressed and splittable, and it supports
    column pruning.
    """
    spark = rows.sparkSession
    path = filesystem.join(create_scratch_folder(spark, prefix), "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition for compute-heavy work, whose cost AQE underestimates from data size alone."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
