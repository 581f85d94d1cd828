"""Key generation: consecutive surrogate keys and date spines."""

from itertools import accumulate

from pyspark.sql import DataFrame

from matchmart.operators.aggregates import count_by, aggregate_by
from matchmart.sources.scratch import materialize

# The lower 33 bits of monotonically_increasing_id() hold the zero-based row index in a partition.
_ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() & {(1 << 33) - 1}"
_DAYS_PER_ARRAY = 1000


def assign_surrogate_keys(
    df: DataFrame, name_col: str, output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive ids from ``start`` to already distinct names, in ascending order.

    The names are range-partitioned and sorted. Each partition is numbered independently and offset
    by the preceding partitions' row counts; only those counts are collected to the driver. The
    partitions are materialized first, so the ids are stable across reads even after executor loss.
    """
    sorted_df = materialize(
        df.orderBy(name_col).selectExpr(
            name_col,
            "spark_partition_id() AS range_no",
            f"{_ROW_INDEX_IN_PARTITION} AS position",
        )
    )
    row_counts = dict(count_by(sorted_df, ["range_no"]).collect())
    offsets = accumulate(
        (row_counts.get(n, 0) for n in range(max(row_counts, default=0))), initial=start
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[range_no]"
    return sorted_df.selectExpr(f"{offset_expr} + position AS {output_col}", name_col)


def column_bounds(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the column's ``lowest`` and ``highest`` value, or nulls if it has none."""
    return aggregate_by(df, [], lowest=f"min({column})", highest=f"max({column})")


def date_spine(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Generate one row per day from the column's earliest date to its latest, if it has any.

    Days are generated in chunks, so an outlier date centuries away doesn't build a huge array.
    """
    chunks = column_bounds(df, column).selectExpr(
        "unix_date(highest) AS last_day",
        f"explode(sequence(unix_date(lowest), unix_date(highest), {_DAYS_PER_ARRAY})) AS first_day",
    )
    days_expr = (
        f"sequence(first_day, least(first_day + {_DAYS_PER_ARRAY - 1}, last_day))"
    )
    return chunks.selectExpr(f"explode({days_expr}) AS day").selectExpr(
        f"date_from_unix_date(day) AS {output_col}"
    )
