"""Merge-on-read tables that support upserts at a cost proportional to the changed data."""

from collections.abc import Iterable, Sequence
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchmart.operators.aggregates import latest_by
from matchmart.operators.joins import keep_without_parent
from matchmart.operators.reshape import derive_columns, union_all
from matchmart.sources.files import StoragePath
from matchmart.sources.tables import (
    FileLayout,
    create_small_dataframe,
    write_with_metrics,
    write_rows,
)
from matchmart.sources.versions import NotPublished, VersionedFolder

_PARTITION = "key_range"


def id_ranges(column: str, width: int = 1 << 20, n_partitions: int = 1024) -> str:
    """Return a partition expression for ranges of ``width`` ids, modulo ``n_partitions``.

    Ids increase over time, so a single delivery touches only a few partitions.
    """
    return f"pmod({column} div {width}, {n_partitions})"


class _TableState(NamedTuple):
    """Table state as of ``n_versions``. Each partition lists its snapshot, then its change sets."""

    n_versions: int
    schema: StructType
    folders: dict[str, list[str]]


class KeyedTable:
    """A single-writer table that supports upserts by key, writing only the changed rows.

    ``partition_expr`` is a SQL expression over the keys with bounded cardinality, and must not
    change for a given location. Each partition is a snapshot plus change sets merged on read. When
    a partition exceeds ``max_change_sets``, only that partition is compacted into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        partition_expr: str = "0",
        max_change_sets: int = 16,
    ):
        self.keys = list(keys)
        self._spark = spark
        self._versions = VersionedFolder(spark, root)
        self._partition = f"string({partition_expr})"
        self._max_change_sets = max_change_sets
        self._known = _TableState(0, StructType(), {})

    def exists(self) -> bool:
        return bool(self._versions.history())

    def replace(self, df: DataFrame) -> None:
        """Publish ``df`` as a full snapshot. Duplicate keys are allowed, but null keys are not."""
        self._publish("whole", df)

    def upsert(self, df: DataFrame) -> int:
        """Upsert ``df``, replacing all stored rows of each matching key, and return its row count.

        Keys in ``df`` must be unique and non-null. An empty input publishes nothing.
        """
        n_rows = self._publish("changes", df.select(*self._current().schema.names))
        state = self._current()
        max_dirs = 1 + self._max_change_sets
        if to_compact := [
            name for name, dirs in state.folders.items() if len(dirs) > max_dirs
        ]:
            self._publish("folded", self._read_partitions(state, to_compact))
        return n_rows

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current version, optionally pruned to the partitions of the keys in ``near``."""
        state = self._current()
        if near is None:
            return self._read_partitions(state, state.folders)
        partition_rows = near.selectExpr(self._partition).distinct().collect()
        return self._read_partitions(
            state, [partition for (partition,) in partition_rows]
        )

    def _publish(self, kind: str, df: DataFrame) -> int:
        draft = self._versions.draft()
        partitioned = derive_columns(df, **{_PARTITION: self._partition}).hint(
            "rebalance", _PARTITION
        )
        layout = FileLayout(partition_by=[_PARTITION])
        _, metrics = write_with_metrics(
            partitioned, draft.table_path(kind), layout, n_rows="count(*)"
        )
        if kind == "whole":
            write_rows(self._no_rows(df.schema), draft.table_path("columns"))
        if kind == "whole" or metrics["n_rows"]:
            self._versions.publish(draft)
        return metrics["n_rows"]

    def _current(self) -> _TableState:
        """Return the published state. Versions are immutable, so only new ones are scanned."""
        cached = self._known
        history = self._versions.history()
        if not history:
            raise NotPublished(f"Nothing is published at {self._versions.root}.")
        schema, dirs = cached.schema, dict(cached.folders)
        for version in history[cached.n_versions :]:
            (kind,) = set(version) - {"columns"}
            if kind == "whole":
                schema, dirs = version["columns"].schema, {}
            for name in StoragePath(self._spark, version.table_path(kind)).names():
                if partition := name.partition("=")[2]:
                    previous_dirs = dirs.get(partition, []) if kind == "changes" else []
                    dirs[partition] = [
                        *previous_dirs,
                        f"{version.table_path(kind)}/{name}",
                    ]
        self._known = current = _TableState(len(history), schema, dirs)
        return current

    def _read_partitions(
        self, state: _TableState, partitions: Iterable[str]
    ) -> DataFrame:
        layers = zip_longest(
            *(state.folders.get(partition, []) for partition in partitions)
        )
        scans = [
            self._spark.read.schema(state.schema).parquet(*filter(None, dirs))
            for dirs in layers
        ]
        snapshot, *change_sets = scans or [self._no_rows(state.schema)]
        if not change_sets:
            return snapshot
        changes = union_all(
            derive_columns(df, _version=str(n)) for n, df in enumerate(change_sets)
        )
        latest = (
            latest_by(changes, self.keys, ["_version"])
            if len(change_sets) > 1
            else changes
        )
        unchanged = keep_without_parent(snapshot, changes, self.keys)
        return unchanged.unionByName(latest.drop("_version")).select(*snapshot.columns)

    def _no_rows(self, schema: StructType) -> DataFrame:
        return create_small_dataframe(self._spark, [], schema.toDDL())
