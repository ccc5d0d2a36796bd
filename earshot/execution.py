"""Helpers for multi-step jobs: shared scratch space, lineage truncation and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from earshot.sources import files

K = TypeVar("K")
V = TypeVar("V")

_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in one JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, which is accessible to all executors."""
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/earshot-{label}-{uuid.uuid4().hex}"
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    if configured_dir := spark.conf.get("spark.checkpoint.dir", None):
        return configured_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="earshot-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch space and return a DataFrame that reads the result.

    The data survives executor loss. Unlike ``checkpoint()``, this also gives the optimizer accurate size
    statistics and allows column pruning, which keeps join plans efficient in iterative jobs.
    """
    return _stored(rows, _new_step_path(rows.sparkSession))


def materialize_job(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of a multi-step job and delete its intermediate files."""
    folder = _new_step_path(spark)
    with temporary_steps(spark):
        return _stored(job(), folder)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit or failure, delete only the directories that :func:`materialize` created inside this block.

    Any data needed after the block must be written elsewhere before it exits.
    """
    folders: list[str] = []
    token = _temporary_folders.set(folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in folders:
            fs, path = files.resolve_hadoop_path(spark, folder)
            fs.delete(path, True)


def _new_step_path(spark: SparkSession) -> str:
    folder = new_scratch_path(spark, "step")
    _temporary_folders.get([]).append(folder)
    return folder


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if its partitions would use at most half the cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[K], V], keys: Iterable[K]
) -> dict[K, V]:
    """Run one independent Spark action per key concurrently, waiting for all to finish before raising any error."""
    with ThreadPoolExecutor() as pool:
        futures = {
            key: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), key
            )
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}
