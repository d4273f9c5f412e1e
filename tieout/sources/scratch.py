"""Materialize intermediate results to shared storage so that they survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tieout.sources import filesystem

_SHARED_FOLDER = "spark.checkpoint.dir"
_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be set except in local mode."""
    folder = (
        spark.conf.get(_SHARED_FOLDER, None) or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {_SHARED_FOLDER} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tieout-"))
    return spark.sparkContext.getCheckpointDir()


def make_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is deleted when the scratch scope or application ends."""
    if scope_dir := _scoped_scratch_folder.get():
        return filesystem.make_folder(spark, scope_dir, label)
    return filesystem.make_folder(
        spark, get_shared_folder(spark), f"tieout-{label}", until_exit=True
    )


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created within this context when it exits.

    They would otherwise accumulate in streaming jobs and other long-running applications.
    """
    with filesystem.temporary_folder(
        spark, get_shared_folder(spark), "tieout-step"
    ) as folder:
        token = _scoped_scratch_folder.set(folder)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


def stage(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Materialize ``rows`` to a scratch table with Parquet ``options`` and return a scan of it."""
    return _store(rows, make_scratch_folder(rows.sparkSession, label), options)


def make_rolling_stage(
    spark: SparkSession, label: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a :func:`stage` variant for loops that deletes each table once the next is written."""
    base_dir = make_scratch_folder(spark, label)
    staged_dirs = []

    def stage_next(rows: DataFrame) -> DataFrame:
        staged_dirs.append(filesystem.make_folder(spark, base_dir, "pass"))
        staged_df = _store(rows, staged_dirs[-1], {})
        if len(staged_dirs) > 1:
            filesystem.remove_owned_folder(spark, staged_dirs.pop(0))
        return staged_df

    return stage_next


def _store(rows: DataFrame, folder: str, options: dict[str, str]) -> DataFrame:
    path = filesystem.join_path(folder, "rows")
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike :func:`stage`, this preserves partitions and their row order."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()
