"""Relational constraint checks. Each check returns the violations with their row counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from matchmart.operators.aggregates import count_by, aggregate_by
from matchmart.operators.joins import keep_without_parent
from matchmart.operators.reshape import drop_if_any_null, unpivot_columns


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys. Keys containing a null are never considered duplicates."""
    return count_by(drop_if_any_null(df, *keys), keys).where("n_rows > 1")


def check_references(
    child: DataFrame,
    parent: DataFrame,
    keys: Mapping[str, str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return non-null foreign keys missing from ``parent``, counted per key and ``group_by``.

    ``keys`` maps each child column to its parent column. The child is aggregated before the join,
    so a hot key contributes only one row per group.
    """
    child_counts = count_by(drop_if_any_null(child, *keys), [*keys, *group_by])
    parent_keys = parent.selectExpr(
        *(f"{parent_col} AS {child_col}" for child_col, parent_col in keys.items())
    )
    return keep_without_parent(child_counts, parent_keys, list(keys))


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``column_name`` and null count of each listed column that contains nulls."""
    null_counts = aggregate_by(
        df, [], **{column: f"count_if({column} IS NULL)" for column in columns}
    )
    return unpivot_columns(null_counts, columns, "column_name", "n_rows").where(
        "n_rows > 0"
    )


def is_outside_domain(column: str, allowed_values: Sequence[int]) -> str:
    """Build a SQL predicate that matches non-null values outside ``allowed_values``."""
    return f"{column} NOT IN ({', '.join(map(str, allowed_values))})"


def check_domain(
    df: DataFrame, column: str, allowed_values: Sequence[int]
) -> DataFrame:
    """Return the column's values outside ``allowed_values``. Nulls are ignored."""
    return count_by(df.where(is_outside_domain(column, allowed_values)), [column])
