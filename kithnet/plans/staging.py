"""Materialization of intermediate tables in the cluster's shared storage.

Results that are read several times, or that end an iteration step, are written as Parquet under
``spark.checkpoint.dir``. This truncates their lineage, makes them resilient to executor loss and
gives the optimizer accurate size statistics. Each application stores its tables in its own
directory, which is removed when the application ends.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from kithnet.errors import MissingSharedDirectoryError
from kithnet.sources.folders import Folder, TempFolder, unique_name

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], str] = {}
_active_writers: dict[SparkSession, tuple[int, str]] = {}
_active_writers_lock = Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors until the application or scope ends."""
    return f"{_scratch_folder(spark)}/{unique_name(label)}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in this context on exit. Required for long-running jobs."""
    folder = TempFolder(spark, _scratch_folder(spark), "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch path and return a DataFrame that reads the result."""
    return materialize_to_path(rows, scratch_path(rows.sparkSession, label))


def materialize_measured(
    rows: DataFrame, label: str, **measures: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also evaluate the SQL aggregates ``measures`` on the result."""
    materialized = materialize(rows, label)
    return materialized, _compute_metrics(materialized, measures)


def write_scratch_file(
    spark: SparkSession, label: str, suffix: str, content: bytes
) -> str:
    """Write a small file that is kept until the application ends, and return its path."""
    path = f"{_application_folder(spark)}/{unique_name(label)}{suffix}"
    Folder(spark, path).write_bytes(content)
    return path


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, keeping only the latest state on disk."""

    def __init__(self, label: str):
        self._label = label
        self._newest: TempFolder | None = None

    def advance(
        self, state: DataFrame, **measures: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint ``state`` and compute ``measures``. The previous state becomes unreadable."""
        spark = state.sparkSession
        folder = TempFolder(spark, _scratch_folder(spark), self._label)
        materialized = materialize_to_path(state, folder.path)
        if self._newest:
            self._newest.remove()
        self._newest = folder
        return materialized, _compute_metrics(materialized, measures)


def materialize_to_path(rows: DataFrame, path: str) -> DataFrame:
    """Like :func:`materialize`, but write to ``path``, which must not already exist."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable eager cleanup of a write's shuffle files, which the written table makes redundant.

    Threads may share a session, so the last writer to finish restores the original setting.
    """
    with _active_writers_lock:
        writer_count, original_value = _active_writers.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_SETTING),
        )
        _active_writers[spark] = writer_count + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _active_writers_lock:
            writer_count, original_value = _active_writers.pop(spark)
            if writer_count > 1:
                _active_writers[spark] = writer_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)


def _compute_metrics(df: DataFrame, measures: dict[str, str]) -> dict[str, Any]:
    # DataFrame.observe would avoid this scan, but in Spark 4.1 it leaves the session unable to
    # apply ML models.
    if not measures:
        return {}
    (metrics,) = df.selectExpr(
        *(f"{sql} AS {name}" for name, sql in measures.items())
    ).collect()
    return metrics.asDict()


def _scratch_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or _application_folder(spark)


def _application_folder(spark: SparkSession) -> str:
    root_dir = _scratch_root(spark)
    cache_key = (spark.sparkContext.applicationId, root_dir)
    if cache_key not in _application_folders:
        folder = TempFolder(spark, root_dir, "kithnet")
        folder.create_until_exit()
        _application_folders[cache_key] = folder.path
    return _application_folders[cache_key]


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise MissingSharedDirectoryError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    # In local mode, all tasks run on one machine and share its temp directory.
    return Path(tempfile.gettempdir()).as_uri()
