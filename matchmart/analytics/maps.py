"""Map analytics: side balance and popularity trends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions.dates import month_label
from matchmart.functions.ratios import safe_ratio
from matchmart.operators.aggregates import count_by, distinct_non_null, aggregate_by
from matchmart.operators.keys import column_bounds
from matchmart.operators.ordered import over
from matchmart.operators.reshape import derive_columns
from matchmart.plans.cleaned import PLAYED_MAP_KEY, with_match_date
from matchmart.sources.scratch import materialize


def side_balance(played_maps_df: DataFrame, picks_df: DataFrame) -> DataFrame:
    """Sum CT and T round wins per map and year, using distinct rows with all side scores set."""
    scores_df = distinct_non_null(
        played_maps_df, *PLAYED_MAP_KEY, "ct_1", "t_1", "ct_2", "t_2"
    )
    totals_df = aggregate_by(
        derive_columns(with_match_date(scores_df, picks_df), year="year(match_date)"),
        ["map_name", "year"],
        maps="count(*)",
        ct_rounds="sum(ct_1) + sum(ct_2)",
        t_rounds="sum(t_1) + sum(t_2)",
    )
    return derive_columns(
        totals_df, ct_share=safe_ratio("ct_rounds", "ct_rounds + t_rounds")
    )


def pool_trend(played_maps_df: DataFrame, picks_df: DataFrame) -> DataFrame:
    """Compute each map's monthly play count, share and month-over-month change.

    Covers every month from the first to the last with any play, filling missing counts with zero.
    """
    dated_maps_df = with_match_date(
        distinct_non_null(played_maps_df, *PLAYED_MAP_KEY), picks_df
    )
    keys = ["month", "map_name"]
    plays_df = materialize(
        count_by(
            derive_columns(dated_maps_df, month="trunc(match_date, 'month')"),
            keys,
            "plays",
        )
    )
    month_spine_df = column_bounds(plays_df, "month").selectExpr(
        "transform(sequence(0, int(months_between(highest, lowest))), n -> add_months(lowest, n))"
    )
    map_months_df = (
        plays_df.select("map_name")
        .distinct()
        .withColumn("months", month_spine_df.scalar())
    )
    dense_df = map_months_df.select(
        "map_name", F.explode("months").alias("month")
    ).join(plays_df, keys, "left")
    return derive_columns(dense_df, plays="coalesce(plays, 0)").selectExpr(
        f"{month_label('month')} AS year_month",
        "map_name",
        "plays AS maps_played",
        f"plays / greatest(sum(plays) {over(['month'])}, 1) AS share",
        f"plays - lag(plays) {over(['map_name'], ['month'])} AS maps_change",
    )
