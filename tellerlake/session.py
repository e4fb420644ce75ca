"""Spark session setup, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tellerlake.files import HadoopDirectory

T = TypeVar("T")

# These settings do not affect query results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this type supports row group pruning on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The remaining settings reduce job startup overhead, which adds up over many small steps.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def build_session(
    app_name: str = "tellerlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the default settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def one_file_per_task(spark: SparkSession) -> SparkSession:
    """Return a new session that copies the config of ``spark`` but scans one file per task."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    session.conf.set("spark.sql.files.openCostInBytes", max_partition_bytes)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_temp_folder()


@cache
def _local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='tellerlake-')}"


def scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{_scope_folder.get() or shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's scratch data on exit. DataFrames created in it must not outlive it."""
    with HadoopDirectory(spark, shared_folder(spark)).temporary_child(
        "scope"
    ) as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame, location: str | None = None) -> DataFrame:
    """Write ``rows`` to shared scratch storage as Parquet and return a scan of the result.

    The data survives executor loss. Unlike a checkpoint, it is columnar and has size statistics,
    so later reads can prune columns and the planner can decide whether to broadcast it.
    """
    location = location or scratch_location(rows.sparkSession, "rows")
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    Waits for all steps to finish before raising the first failure.
    """
    thread_targets = (inheritable_thread_target(spark)(step) for step in steps)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
