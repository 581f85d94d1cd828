"""Intermediate results materialized to shared storage, so they survive executor loss."""

import tempfile
import uuid
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from matchmart.session import is_local
from matchmart.sources.files import StoragePath
from matchmart.sources.tables import FileLayout, write_with_metrics, write_rows

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ROWS_PER_PIECE = 200_000

_RUN_DIR_NAME = f"matchmart-{uuid.uuid4().hex}"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temp dir."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="matchmart-")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch directory, which is deleted on application exit."""
    run_dir = f"{get_checkpoint_dir(spark)}/{_RUN_DIR_NAME}"
    StoragePath(spark, run_dir).create_temporary_folder()
    return f"{run_dir}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, layout: FileLayout = FileLayout()) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so it is computed only once.

    Besides truncating the lineage, this gives Spark accurate size statistics, so a later join
    broadcasts the result exactly when it is small enough.
    """
    return write_rows(df, scratch_path(df.sparkSession, "rows"), layout)


def materialize_small_files(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in small files, ahead of an aggregation on nearly unique keys.

    No setting splits a Parquet row group, so a task that aggregates its scan holds every group of
    a row group in memory, and a row group can have millions of rows. Rewriting the rows needs no
    such memory, and each task that reads the copy gets only a few of its files.
    """
    return materialize(df, FileLayout(max_rows_per_file=ROWS_PER_PIECE))


def materialize_with_metrics(
    df: DataFrame, layout: FileLayout = FileLayout(), /, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute the named SQL aggregates in the same pass."""
    return write_with_metrics(
        df, scratch_path(df.sparkSession, "rows"), layout, **metric_exprs
    )


class RollingCheckpoint:
    """A checkpoint for an iterative job that needs only the state of the previous iteration."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._last: StoragePath | None = None

    def advance(
        self, state: DataFrame, **metric_exprs: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Write ``state`` like :func:`materialize_with_metrics`, then delete the previous one."""
        path = scratch_path(self._spark, "step")
        result = write_with_metrics(state, path, **metric_exprs)
        if self._last:
            self._last.remove()
        self._last = StoragePath(self._spark, path)
        return result


class CheckpointHistory:
    """Checkpoints of every step of an iterative job, which can also be read as one table."""

    def __init__(self, spark: SparkSession, step_column: str):
        self.last_size = 0
        self._spark = spark
        self._step_column = step_column
        self._folder = scratch_path(spark, "trail")
        self._states: list[DataFrame] = []

    def add(self, state: DataFrame) -> DataFrame:
        """Materialize the next state and record its row count in ``last_size``."""
        path = f"{self._folder}/{self._step_column}={len(self._states)}"
        materialized, metrics = write_with_metrics(state, path, n_rows="count(*)")
        self._states.append(materialized)
        self.last_size = metrics["n_rows"]
        return materialized

    def read(self) -> DataFrame:
        """Read all states as one DataFrame, with a column for the zero-based step number."""
        schema = f"{self._states[0].schema.toDDL()}, {self._step_column} int"
        return self._spark.read.schema(schema).parquet(self._folder)
