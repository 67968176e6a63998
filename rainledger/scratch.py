"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import functools
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rainledger.sources.files import Folder, OwnedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


@functools.cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="rainledger-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary one."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    return Path(_get_local_root().name).as_uri()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder under the scratch root and return its URI."""
    folder = Folder(spark, get_scratch_root(spark)).new_subfolder(prefix)
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    return folder.uri


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch Parquet files and return a DataFrame that reads them back.

    This truncates the lineage like a checkpoint, but still allows column pruning downstream and
    gives Spark accurate size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created inside the block or decorated function."""
    tracked_folders: list[OwnedFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def materialize_job(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Store a job's result like :func:`materialize`, then delete its intermediate scratch tables."""
    path = f"{create_scratch_folder(spark, 'result')}/rows"
    with scratch_scope():
        result_df = job()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)
