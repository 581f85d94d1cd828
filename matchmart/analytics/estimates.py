"""Approximate aggregations that trade a known error bound for a single, cheap pass."""

from pyspark.sql import DataFrame

from matchmart.analytics.players import unpivot_stats
from matchmart.functions.dates import month_label
from matchmart.operators.aggregates import count_by, aggregate_by
from matchmart.operators.reshape import derive_columns

PERCENTILES = (10, 50, 90, 99)


def active_players(dated_players_df: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Count rows and estimate distinct players per month, per year and overall (``all``).

    One HyperLogLog sketch is built per month, with a standard error under 1% by default, and the
    sketches are merged for the longer periods.
    """
    monthly_df = aggregate_by(
        derive_columns(dated_players_df, month="trunc(match_date, 'month')"),
        ["month"],
        n_rows="count(*)",
        players=f"hll_sketch_agg(player_id, {log2_buckets})",
    )
    periods_df = monthly_df.selectExpr(
        "*",
        f"explode(array({month_label('month')}, string(year(month)), 'all')) AS period",
    )
    return aggregate_by(
        periods_df,
        ["period"],
        n_rows="sum(n_rows)",
        active_players="hll_sketch_estimate(hll_union_agg(players))",
    )


def stat_quantiles(stat_lines_df: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate percentiles of the decimal stats per map, with rank error up to ``1 / accuracy``."""
    quantiles_sql = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    quantiles_df = aggregate_by(
        unpivot_stats(stat_lines_df, ("kast", "adr", "rating")),
        ["map_name", "stat"],
        n_values="count(*)",
        found=f"percentile_approx(double(stat_value), array({quantiles_sql}), {accuracy})",
    )
    columns = {
        f"p{percentile}": f"found[{i}]" for i, percentile in enumerate(PERCENTILES)
    }
    return derive_columns(quantiles_df, **columns).drop("found")


def frequent_matchups(meetings_df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return team pairs that account for at least ``min_share`` of all meetings.

    The counts are exact. Partial counts are merged in parallel, whereas per-task frequency
    sketches would have to be merged in a single task.
    """
    pair_counts_df = count_by(meetings_df, ["team_a", "team_b"], "meetings")
    total_meetings = pair_counts_df.selectExpr("sum(meetings)").scalar()
    return pair_counts_df.withColumn("total_meetings", total_meetings).where(
        f"meetings >= {min_share}BD * total_meetings"
    )
