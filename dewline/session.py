"""Utilities for Spark sessions, the cluster's shared directory and concurrent Spark jobs."""

import gc
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from dewline.sources.files import HadoopFileSystem

MAX_CONCURRENT_JOBS = 4

Result = TypeVar("Result")

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session.

    No setting is required for correctness: jobs work in any session, regardless of its time zone.
    """
    builder = SparkSession.builder.appName("dewline").config(
        map={
            "spark.ui.enabled": "false",
            # Recording a Python call site for every column expression dominates planning time.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Weather responses reach 100 kB, so the default of 4,096 rows could exhaust the heap.
            "spark.sql.parquet.columnarReaderBatchSize": "512",
            # Allow a small cached micro-batch to be coalesced into a few partitions.
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="dewline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{_scratch_scope.get() or get_shared_dir(spark)}/dewline-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit. Required for long-running jobs."""
    shared_dir = get_shared_dir(spark)
    with HadoopFileSystem(spark, shared_dir).temporary_folder(
        f"{shared_dir}/dewline-"
    ) as scope_dir:
        token = _scratch_scope.set(scope_dir)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


@contextmanager
def releasing_disk(spark: SparkSession) -> Iterator[None]:
    """Run a large step in a :func:`scratch_scope`, then trigger GC to free its shuffle files.

    Spark deletes them only once their plans are garbage collected, which can take half an hour.
    """
    with scratch_scope(spark):
        yield
    gc.collect()
    spark._jvm.System.gc()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back.

    The result is computed once and survives executor loss. Spark also gets accurate size
    statistics, so it broadcasts the result in a join only if it is small.
    """
    scratch_dir = new_scratch_dir(rows.sparkSession)
    rows.write.parquet(scratch_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir)


def materialize_copartitioned_join(joined_df: DataFrame) -> DataFrame:
    """:func:`materialize` a join without shuffling a side partitioned by a subset of the join keys.

    Spark would otherwise reshuffle that side by all join keys. Salted joins rely on that shuffle,
    so ``joined_df`` must not contain a salted join.
    """
    conf = joined_df.sparkSession.conf
    conf_key = "spark.sql.requireAllClusterKeysForCoPartition"
    previous_value = conf.get(conf_key)
    conf.set(conf_key, "false")
    try:
        return materialize(joined_df)
    finally:
        conf.set(conf_key, previous_value)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan or micro-batch across all cores if it has under two partitions per core.

    Spark splits input by byte size, but a few highly compressed files can contain a lot of
    JSON to parse. Large inputs are already well balanced and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() < 2 * parallelism
        else df
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run ``jobs`` in a small thread pool so that their short stages overlap."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        wrapped_jobs = [inheritable_thread_target(spark)(job) for job in jobs]
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
        return [future.result() for future in futures]
