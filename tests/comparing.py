"""Helpers for comparing Spark results with expected rows or DuckDB reference queries."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
from pyspark.sql import DataFrame, SparkSession

from matchmart.cli import discover_queries
from matchmart.duckdb_sql import statement

FEED_TABLES = ("picks", "results", "economy", "players", "results_late", "picks_csv")

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER"}


def connect_duckdb(
    feed_dir: str, tables: Iterable[str] = FEED_TABLES
) -> duckdb.DuckDBPyConnection:
    """Open an in-process connection with a view for each of ``tables`` found in ``feed_dir``."""
    connection = duckdb.connect()
    for name in tables:
        path = Path(feed_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def fetch_reference_rows(
    feed_dir: str, name: str, columns: str = "*", where: str = "true"
) -> list[tuple]:
    """Run the named DuckDB reference query against a feed directory and return its rows."""
    return (
        connect_duckdb(feed_dir)
        .sql(statement(name))
        .filter(where)
        .select(columns)
        .fetchall()
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    return sorted(collect_rows(df, *columns), key=_nulls_last)


def _nulls_last(row: tuple) -> list[tuple]:
    return [(value is None, value) for value in row]


def _floats_last(row: tuple) -> list[tuple]:
    return _nulls_last(
        tuple(0.0 if isinstance(value, float) else value for value in row) + row
    )


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 0.0
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a relative ``tolerance``."""
    unexpected = sorted(
        (Counter(actual) - Counter(expected)).elements(), key=_floats_last
    )
    missing = sorted((Counter(expected) - Counter(actual)).elements(), key=_floats_last)
    assert len(unexpected) == len(
        missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(unexpected, missing, strict=True):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            is_equal = math.isclose(a, b, rel_tol=tolerance) if both_floats else a == b
            assert (
                is_equal
            ), f"got {actual_row}, wanted {expected_row}; {len(missing)} rows differ"


class Answer(NamedTuple):
    """A collected query result: its column names and types, and its rows."""

    dtypes: list[tuple[str, str]]
    rows: list[tuple]

    @classmethod
    def of(cls, df: DataFrame) -> "Answer":
        return cls(df.dtypes, collect_rows(df))


@contextmanager
def answers_to(
    spark: SparkSession, feed_dir: str, names: Iterable[str]
) -> Iterator[dict[str, Future[Answer]]]:
    """Run the named queries concurrently, since on small feeds each leaves most cores idle."""
    queries = discover_queries()
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            name: pool.submit(
                lambda query: Answer.of(query(spark, feed_dir)), queries[name]
            )
            for name in names
        }
        pool.shutdown(cancel_futures=True)


def assert_same_as_sql(
    actual: Answer, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the result exactly matches the DuckDB query's columns, types and rows."""
    expected = connection.sql(sql)
    actual_schema = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in actual.dtypes
    ]
    expected_schema = list(zip(expected.columns, map(str, expected.types), strict=True))
    assert (
        actual_schema == expected_schema
    ), f"{actual_schema} are not {expected_schema}"
    assert_same_rows(actual.rows, expected.fetchall())
