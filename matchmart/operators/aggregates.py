"""Grouped aggregations. All use map-side partial aggregation before the shuffle."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.functions.cells import quoted
from matchmart.functions.ratios import rounded_mean
from matchmart.operators.reshape import derive_columns, drop_if_any_null
from matchmart.sources.scratch import materialize_small_files


def aggregate_by(df: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute each named SQL aggregate."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in measures.items())
    )


def distinct_non_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of ``columns``, excluding any that contain a null."""
    return drop_if_any_null(df.select(*columns), *columns).distinct()


def count_by(
    df: DataFrame, keys: Sequence[str], output_col: str = "n_rows"
) -> DataFrame:
    """Count the rows per key, or all rows if ``keys`` is empty."""
    return aggregate_by(df, keys, **{output_col: "count(*)"})


def sum_by(df: DataFrame, keys: Sequence[str], *columns: str) -> DataFrame:
    """Sum each column per key, keeping the original column names."""
    return aggregate_by(df, keys, **{column: f"sum({column})" for column in columns})


def max_by_key(df: DataFrame, keys: Sequence[str], *columns: str) -> DataFrame:
    """Return one row per key with each column's maximum, computed independently, ignoring nulls."""
    return aggregate_by(df, keys, **{column: f"max({column})" for column in columns})


def latest_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key according to ``order_by``."""
    fields = [
        *order_by,
        *(column for column in df.columns if column not in {*keys, *order_by}),
    ]
    latest = aggregate_by(df, keys, latest=f"max(struct({', '.join(fields)}))")
    return latest.select(*keys, "latest.*")


def drop_non_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop all rows whose key occurs more than once, including exact duplicates."""
    non_key_aggs = {
        column: f"first({column})" for column in df.columns if column not in keys
    }
    with_counts = aggregate_by(
        materialize_small_files(df), keys, _rows="count(*)", **non_key_aggs
    )
    return with_counts.where("_rows = 1").drop("_rows")


def mean_by(
    subtotals: DataFrame,
    keys: Sequence[str],
    sum_col: str,
    count_col: str,
    output_col: str,
    min_count: int = 1,
) -> DataFrame:
    """Return the exact mean to three decimals and the count for keys that reach ``min_count``.

    The input holds subtotals, so it can be pre-aggregated by id before names are joined. For a win
    rate, pass wins as ``sum_col`` and games as ``count_col``.
    """
    eligible_totals = sum_by(subtotals, keys, sum_col, count_col).where(
        f"{count_col} >= {max(min_count, 1)}"
    )
    return eligible_totals.selectExpr(
        *keys, f"{rounded_mean(sum_col, count_col)} AS {output_col}", count_col
    )


def top_k(df: DataFrame, metric: str, k: int, tie_break: str) -> DataFrame:
    """Return the top ``k`` rows by ``metric``; ties sort by ``tie_break`` ascending, nulls last."""
    return df.orderBy(F.desc(metric), F.asc_nulls_last(tie_break)).limit(k)


def top_k_by(
    df: DataFrame, keys: Sequence[str], metric: str, k: int, tie_break: str
) -> DataFrame:
    """Return the :func:`top_k` rows per key, with a 1-based rank in ``place``.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles at most ``k``
    rows per task.
    """
    rank_window = Window.partitionBy(*keys).orderBy(
        F.desc(metric), F.asc_nulls_last(tie_break)
    )
    return df.withColumn("place", F.row_number().over(rank_window)).where(
        f"place <= {k}"
    )


def summarize_columns(
    df: DataFrame,
    columns: Sequence[str],
    cell_exprs: Mapping[str, str],
    **measures: str,
) -> DataFrame:
    """Return one row per ``column_name``, with each measure summed over the column's cells.

    ``cell_exprs`` are evaluated once per ``cell``, and each measure is a numeric or boolean
    expression over them. The columns are unpivoted first, so the generated code stays small
    regardless of table width. An empty table yields zeros.
    """
    array_expr = f"array({', '.join(map(quoted, columns))})"
    cells = derive_columns(
        df.selectExpr(f"posexplode({array_expr}) AS (position, cell)"), **cell_exprs
    )
    cell_measures = cells.selectExpr(
        "position", *(f"bigint({sql}) AS {name}" for name, sql in measures.items())
    )
    zeros = df.sparkSession.range(0, len(columns), numPartitions=1).selectExpr(
        "int(id) AS position", *(f"0L AS {name}" for name in measures)
    )
    totals = sum_by(cell_measures.unionByName(zeros), ["position"], *measures)
    column_names = F.from_json(F.lit(json.dumps(list(columns))), "array<string>")
    return totals.select(
        F.get(column_names, "position").alias("column_name"), *measures
    )
