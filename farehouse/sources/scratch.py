"""Scratch storage in the shared checkpoint folder, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from farehouse.sources.files import TemporaryFolder

_short_lived_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "short_lived_scratch", default=None
)


def new_scratch_path(spark: SparkSession) -> str:
    """An unused path under ``spark.checkpoint.dir`` that is removed when the application ends."""
    folder = _short_lived_folder.get()
    return f"{folder.location}/{uuid4().hex}" if folder else new_app_scoped_path(spark)


def new_app_scoped_path(spark: SparkSession) -> str:
    """Return a scratch path that lasts until application exit, even inside ``short_lived_scratch``."""
    return f"{_get_app_folder(spark, _get_shared_folder(spark)).location}/{uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch files on exit, so long-running jobs don't accumulate them."""
    folder = TemporaryFolder(spark, _get_shared_folder(spark))
    token = _short_lived_folder.set(folder)
    try:
        yield
    finally:
        _short_lived_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame, location: str | None = None) -> DataFrame:
    """Compute ``df`` once by writing it to scratch space and reading it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, it also
    gives downstream steps column pruning and accurate size statistics for join planning.
    """
    spark = df.sparkSession
    location = location or new_scratch_path(spark)
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


class IterationScratch:
    """Scratch space for a loop that retains only the latest iteration's output."""

    def __init__(self):
        self._folder: TemporaryFolder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, then delete the previous iteration's output."""
        spark = df.sparkSession
        previous_folder = self._folder
        self._folder = TemporaryFolder(spark, new_scratch_path(spark))
        materialized_df = materialize(df, f"{self._folder.location}/rows")
        if previous_folder:
            previous_folder.remove()
        return materialized_df


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to the temp folder only in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster"):
        return f"file://{tempfile.gettempdir()}"
    raise ValueError("set spark.checkpoint.dir to a folder that all executors share")


@cache
def _get_app_folder(spark: SparkSession, shared: str) -> TemporaryFolder:
    return TemporaryFolder(spark, shared)
