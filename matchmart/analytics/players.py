"""Player analytics: totals, event rankings, team history, teammates and outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions.cells import text_or_unknown
from matchmart.operators.aggregates import count_by, mean_by, aggregate_by, top_k_by
from matchmart.operators.joins import lookup_required
from matchmart.operators.ordered import find_runs, with_median
from matchmart.operators.pairs import generate_pairs_by_key
from matchmart.operators.reshape import (
    derive_columns,
    drop_if_any_null,
    unpivot_columns,
)
from matchmart.sources.scratch import materialize, materialize_small_files

COUNTED_STATS = ("kills", "assists", "deaths")
PLAYER_STAT_KEYS = ("player_id", "stat")


def stats_cube(dated_lines_df: DataFrame) -> DataFrame:
    """Build a cube of player stats by year, map and country. Rolled-up dimensions are null.

    Stat lines are pre-aggregated per player, so only those totals are expanded into the eight
    grouping sets. The input is materialized first, so no task holds both the aggregation state
    and the sort from the match date join.
    """
    dimensions = ("year", "map_name", "country")
    stat_lines_df = derive_columns(
        dated_lines_df, year="year(match_date)", country=text_or_unknown("country")
    )
    player_totals_df = aggregate_by(
        materialize_small_files(
            stat_lines_df.select(*dimensions, "player_id", "kills", "deaths", "rating")
        ),
        [*dimensions, "player_id"],
        n_lines="count(*)",
        kills="sum(kills)",
        deaths="sum(deaths)",
        rating_sum="sum(rating)",
        n_rated="count(rating)",
    )
    return player_totals_df.cube(*dimensions).agg(
        F.expr("sum(n_lines) AS n_lines"),
        F.expr("count(DISTINCT player_id) AS n_players"),
        F.expr("sum(kills) AS kills"),
        F.expr("sum(deaths) AS deaths"),
        F.expr("try_divide(double(sum(rating_sum)), sum(n_rated)) AS avg_rating"),
    )


def event_top_players(
    stat_lines_df: DataFrame, min_maps: int = 5, k: int = 3
) -> DataFrame:
    """Return each event's ``k`` top-rated players with at least ``min_maps`` rated maps in it."""
    event_lines_df = derive_columns(
        drop_if_any_null(stat_lines_df, "event_id"),
        maps_played="int(rating IS NOT NULL)",
    )
    avg_ratings_df = mean_by(
        event_lines_df,
        ["event_id", "player_id"],
        "rating",
        "maps_played",
        "avg_rating",
        min_maps,
    )
    return top_k_by(avg_ratings_df, ["event_id"], "avg_rating", k, "player_id").select(
        "event_id", "place", "player_id", "avg_rating", "maps_played"
    )


def build_team_stints(dated_appearances_df: DataFrame) -> DataFrame:
    """Group each player's consecutive matches for the same team into stints.

    ``valid_to`` is the start date of the next stint.
    """
    order_columns = ["match_date", "match_id", "team_name"]
    stints_df = find_runs(
        dated_appearances_df, "player_id", order_columns, "team_name"
    ).selectExpr(
        "player_id",
        "int(run_no) AS stint_no",
        "team_name",
        "n_rows AS matches",
        "run_start AS first_date",
        "run_end AS last_date",
    )
    next_stints_df = stints_df.selectExpr(
        "player_id", "stint_no - 1 AS stint_no", "first_date AS valid_to"
    )
    return stints_df.join(next_stints_df, ["player_id", "stint_no"], "left")


def teammate_pairs(appearances_df: DataFrame) -> DataFrame:
    """Count the distinct matches and teams shared by each pair of teammates."""
    pairs_df = generate_pairs_by_key(
        materialize(appearances_df), ["match_id", "team_name"], "player_id"
    )
    return aggregate_by(
        pairs_df.withColumnsRenamed({"first": "player_a", "second": "player_b"}),
        ["player_a", "player_b"],
        matches="count(DISTINCT match_id)",
        teams="count(DISTINCT team_name)",
    )


def unpivot_stats(stat_lines_df: DataFrame, stat_columns: Sequence[str]) -> DataFrame:
    """Unpivot ``stat_columns`` to one row per stat line and statistic, dropping null values."""
    return drop_if_any_null(
        unpivot_columns(stat_lines_df, stat_columns, "stat", "stat_value"), "stat_value"
    )


def stat_medians(stat_values_df: DataFrame) -> DataFrame:
    """Build a value histogram per player and statistic, and add its ``median_value``."""
    histogram_df = count_by(stat_values_df, [*PLAYER_STAT_KEYS, "stat_value"])
    return with_median(histogram_df, PLAYER_STAT_KEYS, "stat_value", "median_value")


def find_stat_outliers(
    stat_lines_df: DataFrame, min_values: int = 30, max_deviations: int = 8
) -> DataFrame:
    """Find kills, assists and deaths more than ``max_deviations`` MADs from the player's median.

    ``mad`` is the median absolute deviation. Where it is 0, nothing is flagged.
    """
    stats_df = stat_lines_df.select("player_id", "match_id", "map_name", *COUNTED_STATS)
    stat_values_df = unpivot_stats(materialize_small_files(stats_df), COUNTED_STATS)
    deviations_df = derive_columns(
        stat_medians(stat_values_df).where(f"n_values >= {min_values}"),
        distance="abs(stat_value - median_value)",
    )
    outliers_df = with_median(deviations_df, PLAYER_STAT_KEYS, "distance", "mad").where(
        f"mad > 0 AND distance > {max_deviations} * mad"
    )
    outlier_lookup_df = materialize(
        outliers_df.select(*PLAYER_STAT_KEYS, "stat_value", "median_value", "mad")
    )
    return lookup_required(
        stat_values_df, outlier_lookup_df, [*PLAYER_STAT_KEYS, "stat_value"]
    ).select(
        "player_id", "match_id", "map_name", "stat", "stat_value", "median_value", "mad"
    )
