"""Truncate DataFrame lineage by writing to shared storage, so results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from triplesift.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# The Parquet codec for dictionaries and matrices, whose terms and dense ids compress well.
COMPACT_CODEC = "zstd"

SaveFn = Callable[[DataFrame], DataFrame]

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_scratch_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a folder that goes at exit.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or _get_temporary_folder().name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a reliable checkpoint. Cheaper than :func:`materialize`."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame, reader: SparkSession | None = None, codec: str | None = None
) -> DataFrame:
    """Compute ``rows`` once into a scratch table that lasts as long as the application.

    A table supports column pruning and gives the planner accurate size statistics. A checkpoint
    keeps its plan's size estimate instead, and in an iterative self-join that estimate is squared
    on every iteration until planning stalls.
    """
    scratch_path = new_scratch_path(rows.sparkSession, "table")
    table = store(rows, scratch_path, reader, codec)
    fs, hadoop_path = files.resolve_hadoop_path(rows.sparkSession, scratch_path)
    if (scope := _scratch_scope.get()) is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scope.callback(fs.delete, hadoop_path, True)
    _scratch_folders[table] = scratch_path
    return table


def release_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables that will not be read again.

    Only DataFrame objects returned directly by :func:`materialize` are affected; others are ignored.
    """
    for table in tables:
        if scratch_path := _scratch_folders.pop(table, None):
            fs, hadoop_path = files.resolve_hadoop_path(
                table.sparkSession, scratch_path
            )
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch tables created in this context on exit. Intended for long-running jobs."""
    with ExitStack() as stack:
        stack.callback(_scratch_scope.reset, _scratch_scope.set(stack))
        yield


def store(
    rows: DataFrame,
    path: str,
    reader: SparkSession | None = None,
    codec: str | None = None,
) -> DataFrame:
    """Write ``rows`` as a new Parquet table, and read it back in their session or in ``reader``."""
    rows.write.parquet(path, compression=codec)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def save_with_metrics(
    save: SaveFn, rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Save ``rows`` and collect global aggregate metrics in the same job."""
    if not metrics:
        return save(rows), {}
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return save(rows.observe(observation, *metric_columns)), observation.get


def counted(save: SaveFn, rows: DataFrame) -> tuple[DataFrame, int]:
    """Save ``rows`` and count them in the same job."""
    saved_df, metrics = save_with_metrics(save, rows, size=F.count("*"))
    return saved_df, metrics["size"]


@cache
def _get_temporary_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="triplesift-", ignore_cleanup_errors=True)
