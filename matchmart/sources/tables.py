"""Directories of Parquet tables, each stored as ``<name>.parquet``."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchmart.session import run_concurrently
from matchmart.sources.files import StoragePath

SUFFIX = ".parquet"
# Every table version is retained, so use zstd to save space unless the session sets a codec.
_CODEC_KEY = "spark.sql.parquet.compression.codec"

Tables = Mapping[str, DataFrame]


class FileLayout(NamedTuple):
    """Partitioning, compression and file size options that override the session defaults."""

    partition_by: Sequence[str] | None = None
    codec: str | None = None
    max_rows_per_file: int | None = None


def write_rows(
    df: DataFrame, path: str, layout: FileLayout = FileLayout()
) -> DataFrame:
    """Write ``df`` as Parquet and return a scan of the output. The path must not exist yet."""
    writer = df.write
    if layout.max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", layout.max_rows_per_file)
    writer.parquet(path, partitionBy=layout.partition_by, compression=layout.codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_with_metrics(
    df: DataFrame, path: str, layout: FileLayout = FileLayout(), /, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`write_rows`, but also compute the named SQL aggregates in the same pass."""
    observation = Observation()
    columns = [F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()]
    return write_rows(df.observe(observation, *columns), path, layout), observation.get


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few summary rows via Arrow, so reading it launches no tasks."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


class TableFolder(Tables):
    """A name-to-DataFrame mapping of a directory's tables, each opened lazily on first access."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}{SUFFIX}"

    def subfolder(self, name: str) -> "TableFolder":
        return TableFolder(self.spark, f"{self.path}/{name}")

    def write(self, name: str, df: DataFrame) -> int:
        """Write a new table and return its row count. Existing tables are never overwritten."""
        path = self.table_path(name)
        layout = FileLayout(codec=self.spark.conf.get(_CODEC_KEY, "zstd"))
        self._opened[name], metrics = write_with_metrics(
            df, path, layout, n_rows="count(*)"
        )
        return metrics["n_rows"]

    def write_all(self, tables: Tables) -> dict[str, int]:
        """Write several tables concurrently with :meth:`write` and return their row counts."""
        writes = {name: partial(self.write, name, df) for name, df in tables.items()}
        return run_concurrently(self.spark, writes)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            if name not in self:
                raise KeyError(f"There is no table {name} in {self.path}.")
            self._opened[name] = self.spark.read.parquet(self.table_path(name))
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return StoragePath(self.spark, self.table_path(str(name))).exists()

    def __iter__(self) -> Iterator[str]:
        names = StoragePath(self.spark, self.path).names()
        return (name.removesuffix(SUFFIX) for name in names if name.endswith(SUFFIX))

    def __len__(self) -> int:
        return sum(1 for _ in self)
