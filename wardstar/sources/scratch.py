"""Shared scratch storage for intermediate results that must survive executor loss."""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardstar.sources.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_run_folders: dict[str, str] = {}
_run_folders_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under `spark.checkpoint.dir`.

    It lasts until the enclosing `scratch_scope` ends or, without one, until the application does.
    """
    return (
        f"{_scope_folder.get() or _get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch data on exit, so it doesn't accumulate in long-running jobs."""
    parent = _get_run_folder(spark)
    with FileSystem(spark, parent).temporary_folder(parent) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(
    df: DataFrame, prefix: str, options: Mapping | None = None
) -> DataFrame:
    """Write `df` to scratch storage with the given Parquet `options` and read it back.

    This truncates the lineage and avoids recomputing the rows for each consumer. It also gives
    Spark accurate size statistics, so downstream joins broadcast the data only if it is small,
    and can split skewed partitions otherwise.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.options(**options or {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_count(
    df: DataFrame, prefix: str, options: Mapping | None = None
) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.count("*").alias("rows")), prefix, options
    )
    return materialized_df, observation.get["rows"]


def _get_run_folder(spark: SparkSession) -> str:
    root = _get_shared_root(spark)
    with _run_folders_lock:
        if root not in _run_folders:
            _run_folders[root] = FileSystem(spark, root).folder_until_exit(root)
        return _run_folders[root]


def _get_shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.match(r"local\b", spark.sparkContext.master):
        return f"file://{tempfile.gettempdir()}"
    raise ValueError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )
