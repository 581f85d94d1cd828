"""The warehouse (``dwh``): five fact tables built from the feeds, and a star schema on top of them.

It is not derived from the normalized model because its rules differ: a match requires both teams,
economy rows do not require a map result, and labels remain text. The star schema also requires a
match date. ``match_filter`` selects the matches that have both teams.
"""

from pyspark.sql import DataFrame

from matchmart.functions.cells import text_or_unknown
from matchmart.functions.dates import calendar_parts, date_key
from matchmart.functions.outcomes import winner_by_score
from matchmart.functions.ratios import safe_ratio
from matchmart.operators.joins import lookup_optional, lookup_required
from matchmart.operators.keys import date_spine
from matchmart.operators.reshape import (
    derive_columns,
    drop_if_any_null,
    unpivot_with_opponent,
)
from matchmart.plans import cleaned, normalized
from matchmart.plans.cleaned import MATCH_KEY, MatchFilter, filter_by_matches
from matchmart.plans.dimensions import with_map_id, with_team_ids
from matchmart.sources.tables import Tables


def get_warehouse_match_ids(picks: DataFrame) -> DataFrame:
    """Return the distinct ids of warehouse matches: those with both teams in a picks row."""
    return cleaned.matches_with_both_teams(picks).select(*MATCH_KEY).distinct()


def filter_to_warehouse_matches(df: DataFrame, picks: DataFrame) -> DataFrame:
    """Keep only the rows whose match is in the warehouse."""
    return filter_by_matches(df, get_warehouse_match_ids(picks))


def fact_match(feeds: Tables, teams: DataFrame) -> DataFrame:
    """Return one denormalized row per picks row that has both teams, with its result summary."""
    headers = cleaned.matches_with_both_teams(feeds["picks"]).withColumnsRenamed(
        {"team_1": "team1_name", "team_2": "team2_name"}
    )
    headers_with_ids = with_team_ids(
        headers, teams, team1_id="team1_name", team2_id="team2_name"
    )
    return lookup_optional(
        headers_with_ids, cleaned.match_summaries(feeds["results"]), MATCH_KEY
    )


def fact_match_map(
    feeds: Tables, match_filter: MatchFilter, maps: DataFrame
) -> DataFrame:
    """Return the played maps, with cleaned scores and raw labels."""
    return with_map_id(
        filter_by_matches(cleaned.played_maps(feeds["results"]), match_filter), maps
    )


def fact_veto_action(
    feeds: Tables, match_filter: MatchFilter, teams: DataFrame, maps: DataFrame
) -> DataFrame:
    """Return the numbered bans, picks and deciders."""
    return normalized.veto_action(
        filter_by_matches(cleaned.matches(feeds["picks"]), match_filter), teams, maps
    )


def fact_economy_round(
    feeds: Tables, match_filter: MatchFilter, maps: DataFrame
) -> DataFrame:
    """Return the economy rounds, whether or not their map has a result."""
    economy = filter_by_matches(cleaned.economy_maps(feeds["economy"]), match_filter)
    return cleaned.economy_rounds(with_map_id(economy, maps))


def player_facts(
    player_rows: DataFrame, teams: DataFrame, maps: DataFrame
) -> DataFrame:
    """Explode player rows into per-map stats, adding team and map ids and the trimmed opponent."""
    rows = derive_columns(player_rows, opponent_name="trim(opponent)")
    player_map_stats = cleaned.player_lines(
        with_team_ids(rows, teams, team_id="team_name")
    )
    return with_map_id(player_map_stats, maps)


def fact_player_map(
    feeds: Tables, match_filter: MatchFilter, teams: DataFrame, maps: DataFrame
) -> DataFrame:
    """Return per-map stats for players with a team, including their raw name and country."""
    return player_facts(
        filter_by_matches(
            cleaned.player_rows_with_team(feeds["players"]), match_filter
        ),
        teams,
        maps,
    )


def dim_date(match_facts: DataFrame) -> DataFrame:
    """Build the date dimension, with one row per day from the first match date to the last."""
    days = date_spine(match_facts, "match_date", "full_date")
    return derive_columns(
        days, date_sk=date_key("full_date"), **calendar_parts("full_date")
    )


def dim_player(player_map_facts: DataFrame) -> DataFrame:
    """Return the distinct id, display name and country of the players who have a fact row."""
    players = derive_columns(
        player_map_facts, player_name=text_or_unknown("player_name")
    )
    return players.select("player_id", "player_name", "country").distinct()


def _get_dated_match_headers(match_facts: DataFrame, *columns: str) -> DataFrame:
    # The date dimension covers every match date, so its key is computed instead of looked up.
    return drop_if_any_null(match_facts, "match_date").selectExpr(
        "match_id", "event_id", f"{date_key('match_date')} AS date_sk", *columns
    )


def fact_team_map_result(match_facts: DataFrame, map_facts: DataFrame) -> DataFrame:
    """Return one row per team and played map, for matches that have a date.

    Scores are assigned to the match header's teams by slot. A null score counts as 0 in
    ``score_for``, ``score_against`` and ``round_diff``, but neither team is marked as the winner.
    """
    team_columns = {("team_id", "opponent_id"): ("team1_id", "team2_id")}
    if "team1_name" in match_facts.columns:
        team_columns["team_name", "opponent_name"] = ("team1_name", "team2_name")
    headers = _get_dated_match_headers(
        match_facts, *(column for pair in team_columns.values() for column in pair)
    )
    sides = unpivot_with_opponent(
        lookup_required(map_facts.drop("event_id"), headers, MATCH_KEY),
        {**team_columns, ("own", "other"): ("result_1", "result_2")},
    )
    return derive_columns(
        sides,
        score_for="coalesce(own, 0)",
        score_against="coalesce(other, 0)",
        round_diff="coalesce(own, 0) - coalesce(other, 0)",
        is_winner=winner_by_score("own", "other"),
    )


def fact_player_map_star(
    match_facts: DataFrame, player_map_facts: DataFrame
) -> DataFrame:
    """Return player-map facts of dated matches, with event and date keys and kill-death measures."""
    return with_kill_measures(with_star_keys(player_map_facts, match_facts))


def with_star_keys(df: DataFrame, match_facts: DataFrame) -> DataFrame:
    """Add each match's event and date keys, keeping only the rows of matches that have a date."""
    return lookup_required(
        df.drop("event_id"), _get_dated_match_headers(match_facts), MATCH_KEY
    )


def with_kill_measures(player_map_facts: DataFrame) -> DataFrame:
    """Add the kill-death difference and ratio to each player-map row."""
    return derive_columns(
        player_map_facts, kdiff="kills - deaths", kd_ratio=safe_ratio("kills", "deaths")
    )
