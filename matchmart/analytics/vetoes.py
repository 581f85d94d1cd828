"""Map veto analytics: pick and ban rates, and win rates by pick type."""

from pyspark.sql import DataFrame

from matchmart.operators.aggregates import distinct_non_null, aggregate_by
from matchmart.operators.joins import (
    hint_shuffle_join,
    keep_with_parent,
    lookup_optional,
    lookup_required,
)
from matchmart.operators.reshape import derive_columns, unpivot_sides
from matchmart.plans import cleaned
from matchmart.plans.cleaned import MATCH_KEY, PLAYED_MAP_KEY

TEAM_MAP_KEYS = ("team_name", "map_name")


def choices(matches_df: DataFrame) -> DataFrame:
    """Return the distinct combinations of match, team and picked map."""
    sides_df = unpivot_sides(
        matches_df,
        team_name=("team_1", "team_2"),
        map_name=("t1_picked_1", "t2_picked_1"),
    )
    return distinct_non_null(sides_df, "match_id", *TEAM_MAP_KEYS)


def pick_ban_rates(matches_df: DataFrame) -> DataFrame:
    """Compute pick and ban counts and rates per team and map.

    The denominator is the number of matches in which the team picked or banned any map.
    """
    actions_df = distinct_non_null(
        cleaned.used_veto_steps(matches_df), "match_id", *TEAM_MAP_KEYS, "action_type"
    )
    action_counts_df = aggregate_by(
        actions_df,
        TEAM_MAP_KEYS,
        bans="count_if(action_type = 'ban')",
        picks="count_if(action_type = 'pick')",
    )
    match_counts_df = aggregate_by(
        actions_df, ["team_name"], team_matches="count(DISTINCT match_id)"
    )
    return derive_columns(
        lookup_required(action_counts_df, match_counts_df, ["team_name"]),
        ban_rate="bans / team_matches",
        pick_rate="picks / team_matches",
    )


def with_pick_flags(scores_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Add ``picked_1`` and ``picked_2``: whether each team, joined by name, picked the map."""
    picks_df = hint_shuffle_join(choices(matches_df))
    for slot in (1, 2):
        team_column = f"team_{slot}"
        team_picks_df = picks_df.selectExpr(
            *PLAYED_MAP_KEY, f"team_name AS {team_column}", f"true AS picked_{slot}"
        )
        scores_df = lookup_optional(
            scores_df, team_picks_df, [*PLAYED_MAP_KEY, team_column]
        )
    return derive_columns(
        scores_df, picked_1="picked_1 IS NOT NULL", picked_2="picked_2 IS NOT NULL"
    )


def win_rate_by_pick_type(scores_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Compute each team's win rate on its own picks, opponent picks, deciders and other maps."""
    deciders_df = distinct_non_null(matches_df, "match_id", "left_over").selectExpr(
        "match_id", "left_over AS map_name", "true AS is_decider"
    )
    flagged_df = with_pick_flags(
        keep_with_parent(scores_df, hint_shuffle_join(matches_df), MATCH_KEY),
        matches_df,
    )
    sides_df = unpivot_sides(
        lookup_optional(flagged_df, hint_shuffle_join(deciders_df), PLAYED_MAP_KEY),
        team_name=("team_1", "team_2"),
        won=("result_1 > result_2", "result_2 > result_1"),
        by_own=("picked_1", "picked_2"),
        by_other=("picked_2", "picked_1"),
    )
    pick_type_expr = """CASE
        WHEN by_own THEN 'own_pick'
        WHEN by_other THEN 'opponent_pick'
        WHEN is_decider THEN 'decider'
        ELSE 'other'
    END"""
    return aggregate_by(
        derive_columns(sides_df, origin=pick_type_expr),
        ["team_name", "origin"],
        maps="count(*)",
        wins="count_if(won)",
        win_rate="count_if(won) / count(*)",
    )
