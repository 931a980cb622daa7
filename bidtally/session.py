"""Utilities for Spark session setup, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Large enough to broadcast an hour of request IDs, so hourly loads can filter the log history without a shuffle.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # An hourly run generates several hundred classes, and a stream reuses its classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Rows with many short keys expand in memory to ten times their shuffle size, and even more relative to Parquet.
SMALL_TASK_BYTES = "16m"
SMALL_TASK_PARTITIONS = 512

_small_tasks_lock = Lock()
_small_task_ref_counts: Counter[SparkSession] = Counter()
_saved_settings: dict[SparkSession, dict[str, str | None]] = {}

_current_scratch_folder: ContextVar[str | None] = ContextVar("scratch", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("bidtally").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone a session on the same cluster with the given config overrides, leaving the original unchanged."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in (spark.conf.getAll | dict(overrides)).items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def new_run_folder_path(spark: SparkSession) -> str:
    """Return a unique path under the cluster's shared checkpoint directory, accessible to all executors.

    The checkpoint directory may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return f"{checkpoint_dir.rstrip('/')}/bidtally-{uuid.uuid4().hex}"
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.mkdtemp(prefix="bidtally-")


def delete_run_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller created and populated in this run."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def create_metadata_df(
    spark: SparkSession, rows: Iterable[Sequence[str]], columns: Sequence[str]
) -> DataFrame:
    """Create a small DataFrame of string metadata. Uses Arrow to avoid starting Python workers on the executors."""
    schema = pa.schema(dict.fromkeys(columns, pa.string()))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    )


def get_scratch_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate tables: that of the enclosing ``scratch_space``, or else a new one."""
    return _current_scratch_folder.get() or new_run_folder_path(spark)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch folder for the block's intermediate tables and delete it on exit."""
    folder = new_run_folder_path(spark)
    token = _current_scratch_folder.set(folder)
    try:
        yield
    finally:
        _current_scratch_folder.reset(token)
        delete_run_folder(spark, folder)


def checkpointed(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, to truncate its lineage and survive executor loss."""
    path = f"{folder or get_scratch_folder(rows.sparkSession)}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query in the block finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Use small partitions for the block's queries, so that more data increases task count rather than task size.

    Blocks may overlap across threads. The original session settings are restored when the last one exits.
    """
    num_partitions = max(
        SMALL_TASK_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    with _small_tasks_lock:
        if not _small_task_ref_counts[spark]:
            settings = {
                "spark.sql.files.maxPartitionBytes": SMALL_TASK_BYTES,
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": SMALL_TASK_BYTES,
                initial_partitions_key: str(
                    max(
                        num_partitions,
                        int(spark.conf.get(initial_partitions_key, None) or 0),
                    )
                ),
            }
            _saved_settings[spark] = {
                key: spark.conf.get(key, None) for key in settings
            }
            _apply_settings(spark, settings)
        _small_task_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _small_tasks_lock:
            _small_task_ref_counts[spark] -= 1
            if not _small_task_ref_counts[spark]:
                del _small_task_ref_counts[spark]
                _apply_settings(spark, _saved_settings.pop(spark))


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for the duration of the block. Spark recomputes partitions lost with an executor."""
    rows = rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Apply ``func`` to independent items, running their Spark jobs concurrently. Errors are raised once all finish."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
