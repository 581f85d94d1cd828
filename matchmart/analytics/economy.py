"""Round-level analytics over economy rows with two distinct teams.

A round's winner label must match a team name exactly; otherwise the winner is unknown. Each row
contains a whole map, so round sequences are processed within the row, without a shuffle.
"""

from pyspark.sql import DataFrame

from matchmart.functions.outcomes import resolve_slot
from matchmart.functions.ratios import bucketize, safe_ratio
from matchmart.operators.aggregates import sum_by, aggregate_by
from matchmart.operators.reshape import (
    derive_columns,
    unpivot_with_opponent,
    unpivot_groups,
    unpivot_sides,
)
from matchmart.plans.cleaned import PLAYED_MAP_KEY, decided_rounds
from matchmart.sources.feeds import ROUND_WINNER_COLUMNS, ROUNDS_PER_HALF

PISTOL_ROUNDS = (1, ROUNDS_PER_HALF + 1)
ROUNDS_TO_WIN = ROUNDS_PER_HALF + 1


def win_rate_by_spend(
    maps_df: DataFrame, width: int = 5000, max_bucket: int = 30000
) -> DataFrame:
    """Compute the round win rate by team and opponent equipment value bucket."""
    bucketed_df = derive_columns(
        decided_rounds(maps_df),
        band_1=bucketize("t1_value", width, max_bucket),
        band_2=bucketize("t2_value", width, max_bucket),
    )
    bucket_counts_df = aggregate_by(
        bucketed_df,
        ["band_1", "band_2"],
        rounds="count(*)",
        wins_1="count_if(team1_won)",
        wins_2="count_if(NOT team1_won)",
    )
    sides_df = unpivot_with_opponent(
        bucket_counts_df,
        {
            ("own_band", "other_band"): ("band_1", "band_2"),
            ("wins", "losses"): ("wins_1", "wins_2"),
        },
    )
    return derive_columns(
        sum_by(sides_df, ["own_band", "other_band"], "rounds", "wins"),
        win_rate="wins / rounds",
    )


def opening_round_conversion(maps_df: DataFrame) -> DataFrame:
    """Count each team's pistol round wins and compute how often it also wins the next round."""
    half_exprs = [
        {
            "opening": resolve_slot(f"r{round_no}_winner", "team_1", "team_2"),
            "following": resolve_slot(f"r{round_no + 1}_winner", "team_1", "team_2"),
        }
        for round_no in PISTOL_ROUNDS
    ]
    pistol_rounds_df = unpivot_groups(maps_df, half_exprs).where("opening IS NOT NULL")
    team_counts_df = aggregate_by(
        unpivot_sides(pistol_rounds_df, team_name=("team_1", "team_2")),
        ["team_name"],
        openings="count(*)",
        openings_won="count_if(opening = team_slot)",
        follow_ups="count_if(opening = team_slot AND following IS NOT NULL)",
        converted="count_if(opening = team_slot AND following = team_slot)",
    )
    return derive_columns(
        team_counts_df, conversion_rate=safe_ratio("converted", "follow_ups")
    )


def find_comebacks(maps_df: DataFrame, min_deficit: int = 5) -> DataFrame:
    """Find maps whose winner trailed by at least ``min_deficit`` rounds.

    ``deficit_round`` is the round in which the maximum deficit was first reached.
    """
    sides_df = unpivot_with_opponent(
        derive_columns(maps_df, labels=f"array({', '.join(ROUND_WINNER_COLUMNS)})"),
        {("team_name", "opponent_name"): ("team_1", "team_2")},
    )
    rounds_won_expr = "size(labels) - size(array_remove(labels, team_name))"
    max_deficit_expr = """aggregate(
        transform(labels, label -> int(label <=> opponent_name) - int(label <=> team_name)),
        struct(0 AS played, 0 AS deficit, 0 AS max_deficit, 0 AS deficit_round),
        (so_far, step) -> struct(
            so_far.played + 1 AS played,
            so_far.deficit + step AS deficit,
            greatest(so_far.max_deficit, so_far.deficit + step) AS max_deficit,
            if(so_far.deficit + step > so_far.max_deficit, so_far.played + 1, so_far.deficit_round)
                AS deficit_round
        )
    )"""
    deficits_df = sides_df.where(f"{rounds_won_expr} >= {ROUNDS_TO_WIN}").selectExpr(
        *PLAYED_MAP_KEY,
        "team_name",
        "opponent_name",
        f"inline(array({max_deficit_expr}))",
    )
    return deficits_df.where(f"max_deficit >= {min_deficit}").drop("played", "deficit")
