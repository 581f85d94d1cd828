"""Report subtotals computed directly from the feeds, without building a layer or generating ids.

Each results or players row counts once per picks row of its match. One side of the join is
pre-aggregated per match, so heavily duplicated matches scale the counts without a row explosion.
"""

from pyspark.sql import DataFrame

from matchmart.functions.cells import text_or_unknown
from matchmart.operators.aggregates import count_by, aggregate_by
from matchmart.operators.joins import keep_with_parent, lookup_required
from matchmart.operators.reshape import derive_columns, unpivot_sides
from matchmart.plans import cleaned
from matchmart.plans.cleaned import MATCH_KEY
from matchmart.sources.tables import Tables


def aggregate_game_totals(
    headers: DataFrame, played_maps: DataFrame, per_map: bool = False
) -> DataFrame:
    """Return ``games``, ``wins`` and ``round_diff`` for both teams of each match header.

    Other header columns are preserved, along with ``map_name`` if ``per_map`` is set. Scores are
    attributed to the header's teams by slot.
    """
    scores = aggregate_by(
        played_maps,
        cleaned.PLAYED_MAP_KEY if per_map else MATCH_KEY,
        games="count(*)",
        wins_1="count_if(result_1 > result_2)",
        wins_2="count_if(result_2 > result_1)",
        lead_1="sum(coalesce(result_1, 0) - coalesce(result_2, 0))",
    )
    return unpivot_sides(
        lookup_required(headers, scores, MATCH_KEY),
        team_name=("team_1", "team_2"),
        wins=("wins_1", "wins_2"),
        round_diff=("lead_1", "-lead_1"),
    )


def aggregate_star_game_totals(feeds: Tables, per_map: bool = False) -> DataFrame:
    """Apply :func:`aggregate_game_totals` to the games eligible for the team star fact table."""
    headers = cleaned.dated_matches(feeds["picks"])
    return aggregate_game_totals(
        headers, cleaned.played_maps(feeds["results"]), per_map
    )


def aggregate_ratings(
    player_stats: DataFrame, key: str, weight: str = "1"
) -> DataFrame:
    """Return ``rating_sum`` and ``maps_played`` per key, weighting each rated row by ``weight``."""
    return aggregate_by(
        player_stats,
        [key],
        rating_sum=f"sum(rating * {weight})",
        maps_played=f"sum(if(rating IS NULL, 0, {weight}))",
    )


def aggregate_star_ratings(feeds: Tables) -> DataFrame:
    """Return rating totals per display name for rows eligible for the player star fact table."""
    header_counts = count_by(
        cleaned.dated_matches(feeds["picks"]), MATCH_KEY, "n_headers"
    )
    player_rows = lookup_required(
        cleaned.player_rows_with_team(feeds["players"]), header_counts, MATCH_KEY
    )
    with_display_name = derive_columns(
        player_rows, player_name=text_or_unknown("player_name")
    )
    return aggregate_ratings(
        cleaned.player_lines(with_display_name), "player_name", "n_headers"
    )


def aggregate_normalized_ratings(feeds: Tables) -> DataFrame:
    """Return rating totals per raw name for rows eligible for the normalized model."""
    matches = cleaned.matches(feeds["picks"])
    player_rows = keep_with_parent(
        cleaned.player_rows_with_team(feeds["players"]), matches, MATCH_KEY
    )
    return aggregate_ratings(cleaned.player_lines(player_rows), "player_name")
