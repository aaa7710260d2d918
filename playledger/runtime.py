"""Helpers for fault-tolerant intermediate results and concurrent execution of independent steps."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from playledger.sources.files import HadoopFileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Result = TypeVar("Result")

_staged_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_staged_in_step: ContextVar[list[DataFrame]] = ContextVar("staged_in_step")


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-process session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="playledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/playledger/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory, preserving partitioning and order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Materialise `rows` as Parquet in the shared directory and read them back.

    Unlike a checkpoint, Parquet allows column pruning and gives the planner accurate size
    statistics, so it only broadcasts data that is actually small. The staging directory is deleted
    by `release_staged`, or otherwise when Spark exits.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "stage")
    rows.write.parquet(path)
    HadoopFileSystem(spark, path).delete_on_exit(path)
    staged_df = spark.read.schema(rows.schema).parquet(path)
    _staged_folders[staged_df] = path
    _staged_in_step.get([]).append(staged_df)
    return staged_df


def run_staged_step(step: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Run `step`, stage its result and release its staged intermediates, even on failure.

    This limits a pipeline's scratch files to those of one step at a time.
    """
    intermediates: list[DataFrame] = []
    token = _staged_in_step.set(intermediates)
    try:
        result = staged(step(*args))
        intermediates.remove(result)
    finally:
        _staged_in_step.reset(token)
        release_staged(*(df for df in intermediates if df in _staged_folders))
    _staged_in_step.get([]).append(result)
    return result


def release_staged(*staged_dfs: DataFrame) -> None:
    """Delete the directories backing `staged` DataFrames, which must not be read afterwards."""
    for df in staged_dfs:
        path = _staged_folders.pop(df)
        HadoopFileSystem(df.sparkSession, path).delete(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at the end of each query.

    Peak disk usage for a chain of staged steps is then that of the largest step, not their sum.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition materialised data across all cores, for work that is CPU-heavy for its size."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, df.rdd.getNumPartitions()), *keys)


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate every row and column by writing to the `noop` sink."""
    rows.write.format("noop").mode("append").save()


@contextmanager
def cached(rows: DataFrame, measured: bool = False) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lost partitions are recomputed.

    If `measured` is true, populate the cache eagerly. The planner then has size statistics in time
    to choose a broadcast join for small data before shuffling the other side.
    """
    rows.persist()
    try:
        if measured:
            force_evaluation(rows)
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
