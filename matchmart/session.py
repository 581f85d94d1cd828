"""Spark session setup and tuning, plus helpers for running Spark actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column costs more than planning a wide table.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh generates a few hundred classes; the default cache size would force many recompiles.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

INPUT_BYTES_PER_TASK = 16 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName("matchmart").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def scale_parallelism(spark: SparkSession, input_bytes: int) -> None:
    """Increase the minimum number of scan and shuffle partitions in proportion to input size.

    Spark targets one task per core until a task reads 128 MB of files or 64 MB of shuffle data.
    Feeds compress so well that this can be many millions of groups. Settings are never lowered.
    """
    n_tasks = input_bytes // INPUT_BYTES_PER_TASK
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    defaults = {
        "spark.sql.files.minPartitionNum": cores,
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": cores,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": shuffle_partitions,
    }
    for setting, default in defaults.items():
        if n_tasks > int(spark.conf.get(setting, None) or default):
            spark.conf.set(setting, n_tasks)


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    Waits for all of them, then returns their results by name or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


@contextmanager
def in_background(spark: SparkSession, action: Callable[[], T]) -> Iterator[Future[T]]:
    """Run a Spark action in a background thread and wait for it when the ``with`` block exits."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        yield pool.submit(inheritable_thread_target(spark)(action))
