"""Skew-tolerant many-to-one joins that allow a hot key to be split across tasks.

The joins add no broadcast hints themselves. Spark broadcasts a side only if it is below
``spark.sql.autoBroadcastJoinThreshold`` or :func:`materialize_lookup` has measured it as small.
Otherwise both sides are shuffled, and adaptive query execution (AQE) splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchmart.operators.reshape import drop_if_any_null
from matchmart.sources.scratch import materialize_with_metrics

_PARTITION_COUNT_UPPER_BOUND = 1 << 24
# Approximate ratio of row size to file size. Spark's broadcast threshold uses the compressed size.
_FILE_COMPRESSION_RATIO = 8


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast when both sides grow with the feeds.

    Spark estimates size from the compressed files and the fraction of columns selected, so it can
    mistake millions of narrow rows for a small table.
    """
    return df.hint("merge")


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table and hint a broadcast or shuffle join based on its measured size."""
    string_sizes = (
        f"coalesce(octet_length({c}), 0)" for c, dtype in df.dtypes if dtype == "string"
    )
    row_bytes = " + ".join([f"{8 * (len(df.columns) + 1)}L", *string_sizes])
    materialized, metrics = materialize_with_metrics(
        df, n_bytes=f"coalesce(sum({row_bytes}), 0)"
    )
    threshold = (
        _FILE_COMPRESSION_RATIO * df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
    return (
        materialized.hint("broadcast")
        if metrics["n_bytes"] <= threshold
        else hint_shuffle_join(materialized)
    )


def reset_partitioning_info(df: DataFrame) -> DataFrame:
    """Hide the partitioning key from the planner without moving any data.

    AQE splits a skewed join only if both inputs come directly from a shuffle and no downstream
    operator relies on the join's partitioning. Grouping by the join key just before or after the
    join would reuse its shuffle, forcing all rows of a hot key into one task.
    """
    return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def lookup_required(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join ``lookup_df`` on ``keys``, dropping unmatched rows."""
    return df.join(reset_partitioning_info(lookup_df), list(keys))


def lookup_optional(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``lookup_df`` on ``keys``; unmatched rows get nulls."""
    return df.join(reset_partitioning_info(lookup_df), list(keys), "left")


def lookup_by_roles(
    df: DataFrame, lookup_df: DataFrame, key: str, value: str, **roles: str
) -> DataFrame:
    """Look up ``value`` in ``lookup_df`` once per role, e.g. for a team and for its opponent.

    Each role maps an output column to the input column that is joined to ``key``.
    """
    for output_col, join_col in roles.items():
        role_lookup = lookup_df.selectExpr(
            f"{key} AS {join_col}", f"{value} AS {output_col}"
        )
        df = lookup_optional(df, role_lookup, [join_col])
    return df


def keep_with_parent(
    df: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key exists in ``parent`` (semi join). Duplicate parents cause no fan-out."""
    return df.join(
        reset_partitioning_info(parent.select(*keys).distinct()),
        list(keys),
        "left_semi",
    )


def keep_without_parent(
    df: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is missing from ``parent`` or contains a null (anti join)."""
    return df.join(
        reset_partitioning_info(parent.select(*keys).distinct()),
        list(keys),
        "left_anti",
    )


def drop_orphans(df: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter wide rows like :func:`keep_with_parent`, shuffling only keys when orphans are few."""
    non_null_df = drop_if_any_null(df, *keys)
    orphan_keys = keep_without_parent(
        non_null_df.select(*keys).distinct(), hint_shuffle_join(parent), keys
    )
    return non_null_df.join(materialize_lookup(orphan_keys), list(keys), "left_anti")
