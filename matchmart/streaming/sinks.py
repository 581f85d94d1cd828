"""Streaming table sinks with exactly-once semantics.

A table's location holds both its data and the stream's checkpoint. Restarting the same stream at
the same location resumes it after a stop or a crash, without losing or duplicating rows.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matchmart.operators.joins import lookup_optional
from matchmart.operators.reshape import derive_columns
from matchmart.session import is_local
from matchmart.sources.keyed_tables import KeyedTable
from matchmart.sources.scratch import RollingCheckpoint
from matchmart.sources.tables import create_small_dataframe

# These streams never drop late rows, so their state is unbounded and must be stored off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, so a starting query copies them."""
    defaults = dict(STATE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and each one is a separate RocksDB instance.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class LiveTable(ABC):
    """A stored table together with the streaming query that writes to it."""

    def __init__(self, stream: DataFrame, location: str):
        self._spark = stream.sparkSession
        self._rows = stream
        self._table_path = f"{location}/table"
        self._checkpoint_path = f"{location}/checkpoint"

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or run it once."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer().option("checkpointLocation", self._checkpoint_path)
        with _default_state_settings(self._spark):
            return writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the table."""
        self.start().awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter: ...

    def _no_rows(self) -> DataFrame:
        return create_small_dataframe(self._spark, [], self._rows.schema.toDDL())


class AppendTable(LiveTable):
    """An append-only table that receives each row of the stream exactly once."""

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._rows.schema).parquet(self._table_path)

    def _writer(self) -> DataStreamWriter:
        return self._rows.writeStream.format("parquet").option("path", self._table_path)


class UpsertTable(LiveTable):
    """A table that holds the latest row for each key of a streaming aggregation.

    Each micro-batch upserts only the keys it changed. Its rows are totals, not increments, so
    replays are idempotent. See :class:`KeyedTable` for ``partition_expr``.
    """

    def __init__(
        self, stream: DataFrame, location: str, keys: Sequence[str], partition_expr: str
    ):
        super().__init__(stream, location)
        self._table = KeyedTable(self._spark, self._table_path, keys, partition_expr)

    def read(self) -> DataFrame:
        return self._table.read() if self._table.exists() else self._no_rows()

    def _writer(self) -> DataStreamWriter:
        return self._rows.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._table.exists():
            self._table.upsert(batch_df)
        else:
            self._table.replace(batch_df)


class RunningSumTable(LiveTable):
    """A table of running sums per key, incremented by each micro-batch's ``aggregate_fn`` result.

    The aggregation is a regular batch query, so its joins can split skewed keys, unlike stateful
    streaming joins. Each row records the last batch id applied to it, so replays are idempotent.
    """

    def __init__(
        self,
        stream: DataFrame,
        location: str,
        keys: Sequence[str],
        partition_expr: str,
        aggregate_fn: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(stream, location)
        self._table = KeyedTable(self._spark, self._table_path, keys, partition_expr)
        self._tally = aggregate_fn
        self._tallies = RollingCheckpoint(self._spark)

    def read(self) -> DataFrame:
        if not self._table.exists():
            return self._tally(self._no_rows())
        return self._table.read().drop("last_batch")

    def _writer(self) -> DataStreamWriter:
        return self._rows.writeStream.foreachBatch(self._add)

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        keys, deltas = self._table.keys, self._tally(batch_df)
        if not self._table.exists():
            self._table.replace(derive_columns(deltas, last_batch=f"{batch_id}L"))
            return
        deltas, _ = self._tallies.advance(deltas, n_rows="count(*)")
        stored = self._table.read(near=deltas).selectExpr(*keys, "struct(*) AS stored")
        pending = lookup_optional(deltas, stored, keys).where(
            f"stored IS NULL OR stored.last_batch < {batch_id}"
        )
        sums = {
            c: f"{c} + coalesce(stored.{c}, 0)" for c in deltas.columns if c not in keys
        }
        self._table.upsert(
            derive_columns(pending, **sums, last_batch=f"{batch_id}L").drop("stored")
        )
