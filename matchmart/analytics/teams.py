"""Team analytics: head-to-head records, form, streaks, event standings, upsets and lineups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchmart.functions.ratios import bucketize, safe_ratio
from matchmart.operators.aggregates import sum_by, aggregate_by
from matchmart.operators.joins import lookup_optional, lookup_required
from matchmart.operators.ordered import find_runs, over, rank_by
from matchmart.operators.reshape import derive_columns
from matchmart.plans.cleaned import MATCH_KEY, team_maps
from matchmart.sources.scratch import materialize

TEAM_MATCH_KEYS = ("team_name", "match_date", "match_id")


def head_to_head(scores_df: DataFrame) -> DataFrame:
    """Compute the head-to-head record per team pair, with ``team_a`` sorted before ``team_b``."""
    ordered_pairs_df = derive_columns(
        scores_df,
        team_a="least(team_1, team_2)",
        team_b="greatest(team_1, team_2)",
        lead="if(team_1 < team_2, result_1 - result_2, result_2 - result_1)",
    )
    return aggregate_by(
        ordered_pairs_df,
        ["team_a", "team_b"],
        matches="count(DISTINCT match_id)",
        maps="count(*)",
        wins_a="count_if(lead > 0)",
        wins_b="count_if(lead < 0)",
        draws="count_if(lead = 0)",
        round_diff_a="sum(lead)",
    )


def trailing_window_sum(
    column: str, partition_keys: Sequence[str], lookback_days: int
) -> str:
    """Build SQL that sums ``column`` over the prior ``lookback_days``, excluding the current day.

    Expects one row per partition key and ``match_date``.
    """
    frame = f"RANGE BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING"
    return f"coalesce(sum({column}) {over(partition_keys, ['match_date'], frame)}, 0)"


def prematch_form(dated_scores_df: DataFrame, lookback_days: int = 90) -> DataFrame:
    """Compute each team's results in the ``lookback_days`` before each match, and its rest days.

    Same-day results are excluded. The window runs over one row per team and day, so its size is
    bounded by the number of days regardless of how many matches a team plays.
    """
    team_day_keys = ("team_name", "match_date")
    team_matches_df = materialize(
        aggregate_by(
            team_maps(dated_scores_df),
            TEAM_MATCH_KEYS,
            maps="count(*)",
            wins="count_if(won)",
        )
    )
    form_df = sum_by(team_matches_df, team_day_keys, "maps", "wins").selectExpr(
        *team_day_keys,
        f"{trailing_window_sum('maps', ['team_name'], lookback_days)} AS prior_maps",
        f"{trailing_window_sum('wins', ['team_name'], lookback_days)} AS prior_wins",
        f"datediff(match_date, lag(match_date) {over(['team_name'], ['match_date'])}) AS rest_days",
    )
    return lookup_optional(team_matches_df, form_df, team_day_keys).selectExpr(
        "match_id",
        *team_day_keys,
        "prior_maps",
        "prior_wins",
        f"{safe_ratio('prior_wins', 'prior_maps')} AS prior_win_rate",
        "rest_days",
    )


def win_streaks(dated_scores_df: DataFrame) -> DataFrame:
    """Compute each team's longest match win streak (the earliest on ties) and its current streak.

    A team wins a match by winning more maps than it loses. Matches are ordered by date, then id.
    """
    outcomes_df = aggregate_by(
        team_maps(dated_scores_df),
        TEAM_MATCH_KEYS,
        won="count_if(won) > count_if(lost)",
    )
    runs_df = find_runs(outcomes_df, "team_name", ["match_date", "match_id"], "won")
    team_streaks_df = aggregate_by(
        runs_df,
        ["team_name"],
        matches="sum(n_rows)",
        best="max(if(won, struct(n_rows, -run_no, run_start, run_end), NULL))",
        current_streak="max_by(if(won, n_rows, 0), run_no)",
    )
    return team_streaks_df.selectExpr(
        "team_name",
        "matches",
        "coalesce(best.n_rows, 0) AS longest_streak",
        "best.run_start AS streak_start",
        "best.run_end AS streak_end",
        "current_streak",
    )


def event_standings(game_totals_df: DataFrame, event_names_df: DataFrame) -> DataFrame:
    """Rank each event's teams by maps won, then by round difference. Ties share a rank."""
    measures = ("games", "wins", "round_diff")
    team_totals_df = sum_by(
        game_totals_df.where("event_id IS NOT NULL"),
        ["event_id", "team_name"],
        *measures,
    )
    ranked_df = rank_by(
        materialize(team_totals_df), ["event_id"], "wins", "round_diff", "place"
    )
    return lookup_optional(ranked_df, event_names_df, ["event_id"]).select(
        "event_id", "event_name", "team_name", *measures, "place"
    )


def upsets_by_rank_gap(
    scores_df: DataFrame,
    match_summaries_df: DataFrame,
    width: int = 10,
    max_bucket: int = 100,
) -> DataFrame:
    """Compute how often the underdog (the larger rank number) wins a map, per rank gap bucket."""
    with_ranks_df = lookup_required(
        scores_df, match_summaries_df.where("rank_1 <> rank_2"), MATCH_KEY
    )
    bucketed_df = derive_columns(
        with_ranks_df,
        gap_from=bucketize("abs(rank_1 - rank_2)", width, max_bucket),
        upset="if(rank_1 < rank_2, result_2 > result_1, result_1 > result_2)",
    )
    return aggregate_by(
        bucketed_df,
        ["gap_from"],
        maps="count(*)",
        upsets="count_if(upset)",
        upset_rate="count_if(upset) / count(*)",
    )


def lineup_win_rates(lineups_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Compute each five-player lineup's record, joining map results on match and team name."""
    join_keys = ("match_id", "team_name")
    results_df = aggregate_by(
        team_maps(scores_df), join_keys, maps="count(*)", wins="count_if(won)"
    )
    return aggregate_by(
        lineups_df.join(results_df, list(join_keys)),
        ["team_name", "lineup"],
        matches="count(*)",
        maps="sum(maps)",
        wins="sum(wins)",
        win_rate="sum(wins) / sum(maps)",
    )
