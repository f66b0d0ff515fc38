"""Materialize intermediate DataFrames under the session's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sluiceway.sources.folders import PARQUET_OPTIONS, Folder, OwnedFolder

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)


def scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Create a shared directory, deleted when the :func:`scratch_scope` or application exits."""
    folder = OwnedFolder.within(Folder(spark, _get_checkpoint_root(spark)), prefix)
    if (stack := _cleanup_stack.get()) is None:
        folder.remove_at_exit()
    else:
        stack.callback(folder.remove)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write to shared storage and read back, so reuse is cheap and survives executor loss."""
    return _store(df, scratch_folder(df.sparkSession, "step"))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch directories."""
    folder = scratch_folder(spark, "result")
    with scratch_scope():
        return _store(compute(), folder)


def leaves_only_its_result(
    report: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to run through :func:`materialize_result`."""

    @wraps(report)
    def wrapper(df: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        return materialize_result(df.sparkSession, lambda: report(df, *args, **kwargs))

    return wrapper


def _store(df: DataFrame, folder: Folder) -> DataFrame:
    path = (folder / "rows").path
    df.write.options(**PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit; write out any results first."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()
