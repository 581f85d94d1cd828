"""Order-dependent operations for groups that may be too large for one task.

A plain window function sends an entire group to one task. These operators apply windows only to
a group's value counts or to range partitions of the group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchmart.operators.aggregates import count_by, sum_by, aggregate_by
from matchmart.operators.joins import lookup_optional
from matchmart.operators.reshape import derive_columns
from matchmart.sources.scratch import materialize

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def over(keys: Sequence[str], order_by: Sequence[str] = (), frame: str = "") -> str:
    """Build the SQL ``OVER`` clause for a window partitioned by ``keys``."""
    order_clause = f" ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(keys)}{order_clause} {frame})"


def _with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    return derive_columns(
        histogram,
        _through=f"sum(n_rows) {over(keys, [value_col], CUMULATIVE_FRAME)}",
        n_values=f"sum(n_rows) {over(keys)}",
    )


def with_median(
    histogram: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the exact median of ``value_col`` per key, averaging the middle two for an even count.

    ``histogram`` holds each key's values with their frequency in ``n_rows``. The key's total
    frequency is also added, as ``n_values``.
    """
    lower = f"min(if(2 * _through >= n_values, {value_col}, NULL)) {over(keys)}"
    upper = f"min(if(2 * _through > n_values, {value_col}, NULL)) {over(keys)}"
    median = f"(double({lower}) + double({upper})) / 2"
    return derive_columns(
        _with_cumulative_counts(histogram, keys, value_col), **{output_col: median}
    ).drop("_through")


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, **quantiles: float
) -> DataFrame:
    """Compute each named quantile per key: the smallest value whose cumulative fraction reaches it.

    Unlike an approximate sketch, this is independent of row order. Best for low-cardinality values.
    """
    cumulative_counts = _with_cumulative_counts(
        count_by(df, [*keys, value_col]), keys, value_col
    )
    quantile_exprs = {
        name: f"min(if(_through >= {quantile} * n_values, {value_col}, NULL))"
        for name, quantile in quantiles.items()
    }
    return aggregate_by(cumulative_counts, keys, **quantile_exprs)


def rank_by(
    df: DataFrame,
    keys: Sequence[str],
    primary_col: str,
    secondary_col: str,
    output_col: str,
) -> DataFrame:
    """Rank each key's rows by two non-null scores, both descending; ties leave a gap (1, 1, 3).

    The rank is based on the number of rows with a higher primary score, plus those with the same
    primary and a higher secondary score. Both counts use windows over distinct scores only.
    """
    score_counts = count_by(df, [*keys, primary_col, secondary_col], "_rows")

    def count_preceding_rows(partition_by: Sequence[str], score_col: str) -> str:
        return f"coalesce(sum(_rows) {over(partition_by, [f'{score_col} DESC'], PRECEDING_ROWS_FRAME)}, 0)"

    primary_offsets = sum_by(score_counts, [*keys, primary_col], "_rows").selectExpr(
        *keys, primary_col, f"{count_preceding_rows(keys, primary_col)} AS _ahead"
    )
    ranks = lookup_optional(
        score_counts, primary_offsets, [*keys, primary_col]
    ).selectExpr(
        *keys,
        primary_col,
        secondary_col,
        f"int(1 + _ahead + {count_preceding_rows([*keys, primary_col], secondary_col)}) AS {output_col}",
    )
    return lookup_optional(df, ranks, [*keys, primary_col, secondary_col])


def find_runs(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Find runs of consecutive rows with the same non-null value per key (gaps and islands).

    ``order_by`` must be unique within a key. Returns one row per run: the key, a 1-based ``run_no``,
    the value, ``n_rows``, and ``run_start`` and ``run_end`` from the first ``order_by`` column.

    Rows are range-partitioned by key and order, which splits a hot key evenly across partitions.
    Runs are found per partition, then merged using one summary row per key and partition.
    """
    partition_keys = [key, "_slice"]
    # Range boundaries are sampled, so materialize the partitions before two steps depend on them.
    partitioned = materialize(
        derive_columns(
            df.select(*dict.fromkeys([key, *order_by, value_col])).repartitionByRange(
                key, *order_by
            ),
            _slice="spark_partition_id()",
        )
    )
    with_start_flags = derive_columns(
        partitioned,
        _new=f"int(NOT {value_col} <=> lag({value_col}) {over(partition_keys, order_by)})",
    )
    with_run_ids = derive_columns(
        with_start_flags,
        _piece=f"sum(_new) {over(partition_keys, order_by, CUMULATIVE_FRAME)}",
    )
    partial_runs = materialize(
        aggregate_by(
            with_run_ids,
            [*partition_keys, "_piece", value_col],
            n_rows="count(*)",
            run_start=f"min({order_by[0]})",
            run_end=f"max({order_by[0]})",
        )
    )
    with_offsets = lookup_optional(
        partial_runs, _run_offsets(partial_runs, key, value_col), partition_keys
    )
    return aggregate_by(
        derive_columns(with_offsets, run_no="_offset + _piece"),
        [key, "run_no", value_col],
        n_rows="sum(n_rows)",
        run_start="min(run_start)",
        run_end="max(run_end)",
    )


def _run_offsets(partial_runs: DataFrame, key: str, value_col: str) -> DataFrame:
    """For each key and partition, count the runs that ended in earlier partitions."""
    summaries = aggregate_by(
        partial_runs,
        [key, "_slice"],
        _pieces="max(_piece)",
        _first=f"min_by({value_col}, _piece)",
        _last=f"max_by({value_col}, _piece)",
    )
    with_continuation = derive_columns(
        summaries, _continues=f"int(_first <=> lag(_last) {over([key], ['_slice'])})"
    )
    cumulative_runs = (
        f"sum(_pieces - _continues) {over([key], ['_slice'], CUMULATIVE_FRAME)}"
    )
    return with_continuation.selectExpr(
        key, "_slice", f"{cumulative_runs} - _pieces AS _offset"
    )
