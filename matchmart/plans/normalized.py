"""The normalized model (``rel``): one table per entity or association.

A match exists if its id appears in the picks feed, and labels are resolved to slots. Builders do
not choose between rows with duplicate keys: all are kept, and the layer then fails validation.
Ids are looked up before rows are exploded, and name columns are retained until the table is
written. ``match_filter`` selects the matches that exist.
"""

from pyspark.sql import DataFrame

from matchmart.functions.cells import clean_text
from matchmart.functions.outcomes import resolve_slot, winner_by_name
from matchmart.operators.joins import (
    drop_orphans,
    reset_partitioning_info,
    lookup_optional,
)
from matchmart.operators.reshape import derive_columns, drop_if_any_null, unpivot_sides
from matchmart.plans import cleaned
from matchmart.plans.cleaned import (
    MATCH_KEY,
    PLAYED_MAP_KEY,
    MatchFilter,
    filter_by_matches,
)
from matchmart.plans.dimensions import with_map_id, with_team_ids
from matchmart.sources.tables import Tables


def match(feeds: Tables) -> DataFrame:
    """Return a typed match header for every picks row that has a match id."""
    return cleaned.matches(feeds["picks"])


def match_team(feeds: Tables, teams: DataFrame) -> DataFrame:
    """Return one row per match side that has a team name, with its rank, map wins and outcome.

    Teams come from picks and the rest from results, aligned by slot regardless of team names.
    """
    results = derive_columns(feeds["results"], match_winner=clean_text("match_winner"))
    sides = unpivot_sides(
        lookup_optional(match(feeds), cleaned.match_summaries(results), MATCH_KEY),
        team_name=("team_1", "team_2"),
        other_name=("team_2", "team_1"),
        rank=("rank_1", "rank_2"),
        map_wins=("map_wins_1", "map_wins_2"),
    )
    outcomes = derive_columns(
        sides, is_winner=winner_by_name("match_winner", "team_name", "other_name")
    )
    return with_team_ids(
        drop_if_any_null(outcomes, "team_name"), teams, team_id="team_name"
    )


def match_map(feeds: Tables, match_filter: MatchFilter, maps: DataFrame) -> DataFrame:
    """Return the played maps of known matches, with winner and starting side resolved to slots."""
    maps_with_slots = cleaned.played_maps(
        feeds["results"],
        starting_ct_slot=resolve_slot("starting_ct", "trim(team_1)", "trim(team_2)"),
        winner_slot=resolve_slot("map_winner", "trim(team_1)", "trim(team_2)"),
    )
    played_maps = filter_by_matches(maps_with_slots, match_filter)
    column_renames = {
        f"{source}_{slot}": f"team{slot}_{target}"
        for slot in (1, 2)
        for source, target in (("result", "score"), ("ct", "ct"), ("t", "t"))
    }
    return with_map_id(played_maps.withColumnsRenamed(column_renames), maps)


def veto_action(match_rows: DataFrame, teams: DataFrame, maps: DataFrame) -> DataFrame:
    """Return each match row's numbered bans, picks and decider. Skipped steps leave number gaps."""
    matches_with_ids = with_team_ids(
        match_rows, teams, team_1_id="team_1", team_2_id="team_2"
    )
    steps = cleaned.veto_steps(matches_with_ids, team_id="{}_id")
    return with_map_id(
        steps.where("team_name IS NOT NULL OR action_type = 'decider'"), maps
    )


def economy_round(
    feeds: Tables, match_filter: MatchFilter, maps: DataFrame
) -> DataFrame:
    """Return the rounds of maps that have a result in a known match, with the winner as a slot."""
    result_keys = cleaned.played_maps(feeds["results"]).select(*PLAYED_MAP_KEY)
    valid_keys = reset_partitioning_info(filter_by_matches(result_keys, match_filter))
    economy = cleaned.economy_maps(
        feeds["economy"], label_1="trim(team_1)", label_2="trim(team_2)"
    )
    valid_economy = drop_orphans(economy, valid_keys, PLAYED_MAP_KEY)
    return derive_columns(
        cleaned.economy_rounds(with_map_id(valid_economy, maps)),
        team1_value="t1_value",
        team2_value="t2_value",
        winner_slot=resolve_slot("round_winner", "label_1", "label_2"),
    )


def player(feeds: Tables) -> DataFrame:
    """Return every distinct combination of player id, raw name and raw country."""
    rows = cleaned.parse_feed(feeds["players"], "players", ["player_id"], only=[])
    return rows.select("player_id", "player_name", "country").distinct()


def player_map(
    feeds: Tables, match_filter: MatchFilter, teams: DataFrame, maps: DataFrame
) -> DataFrame:
    """Return per-map stats for players with a team in known matches, even if all stats are null."""
    rows = filter_by_matches(
        cleaned.player_rows_with_team(feeds["players"]), match_filter
    )
    rows_with_ids = with_team_ids(
        derive_columns(rows, opponent_name=clean_text("opponent")),
        teams,
        team_id="team_name",
        opponent_team_id="opponent_name",
    )
    return with_map_id(cleaned.player_lines(rows_with_ids), maps)
