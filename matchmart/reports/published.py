"""The reports defined in :mod:`matchmart.reports.kpis`, computed from a published layer.

Facts are pre-aggregated by key, so dimensions are joined to aggregates rather than to fact rows.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from matchmart.operators.aggregates import count_by, aggregate_by
from matchmart.operators.joins import lookup_required
from matchmart.operators.reshape import union_all
from matchmart.reports import kpis
from matchmart.reports.subtotals import aggregate_ratings
from matchmart.sources.tables import Tables

_DIMENSION_BY_KEY = {
    "team_id": "dim_team",
    "map_id": "dim_map",
    "event_id": "dim_event",
    "date_sk": "dim_date",
    "player_id": "dim_player",
}


def star_join(facts: DataFrame, dwh: Tables, *keys: str) -> DataFrame:
    """Join ``facts`` to the dimension table for each of the given keys."""
    for key in keys:
        facts = lookup_required(facts, dwh[_DIMENSION_BY_KEY[key]], [key])
    return facts


def aggregate_game_totals(dwh: Tables, *keys: str) -> DataFrame:
    """Count games and wins in the team fact table, grouped by the given dimension keys."""
    game_totals = aggregate_by(
        dwh["fact_team_map_result"], keys, games="count(*)", wins="count_if(is_winner)"
    )
    return star_join(game_totals, dwh, *keys).withColumnRenamed(
        "full_date", "match_date"
    )


def top_teams(dwh: Tables) -> DataFrame:
    return kpis.top_teams(aggregate_game_totals(dwh, "team_id"))


def top_players(dwh: Tables) -> DataFrame:
    ratings = aggregate_ratings(dwh["fact_player_map_star"], "player_id")
    return kpis.top_players(star_join(ratings, dwh, "player_id"))


def top_maps(dwh: Tables) -> DataFrame:
    map_counts = count_by(dwh["fact_match_map"], ["map_id"], "maps_played")
    return kpis.top_maps(star_join(map_counts, dwh, "map_id"))


def monthly_win_rate(dwh: Tables) -> DataFrame:
    return kpis.monthly_win_rate(aggregate_game_totals(dwh, "date_sk", "team_id"))


def team_map_win_rate(dwh: Tables) -> DataFrame:
    return kpis.team_map_win_rate(aggregate_game_totals(dwh, "map_id", "team_id"))


def weekend_map_win_rate(dwh: Tables) -> DataFrame:
    return kpis.weekend_map_win_rate(aggregate_game_totals(dwh, "date_sk", "map_id"))


def rel_top_maps(rel: Tables) -> DataFrame:
    map_counts = count_by(rel["match_map"], ["map_id"], "maps_played")
    return kpis.rel_top_maps(lookup_required(map_counts, rel["map"], ["map_id"]))


def rel_top_players(rel: Tables) -> DataFrame:
    ratings = aggregate_ratings(rel["player_map"], "player_id")
    return kpis.rel_top_players(lookup_required(ratings, rel["player"], ["player_id"]))


def teams_per_match(rel: Tables) -> DataFrame:
    return kpis.teams_per_match(rel["match_team"])


def table_counts(tables: Tables) -> DataFrame:
    """Return the row count of each table."""
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS n_rows")
        for name, df in tables.items()
    )


class Report(NamedTuple):
    """A report's source layer and the function that computes it from that layer's tables."""

    layer: str
    answer: Callable[[Tables], DataFrame]


REPORTS = {
    "top_teams": Report("dwh", top_teams),
    "top_players": Report("dwh", top_players),
    "top_maps": Report("dwh", top_maps),
    "monthly_win_rate": Report("dwh", monthly_win_rate),
    "team_map_win_rate": Report("dwh", team_map_win_rate),
    "weekend_map_win_rate": Report("dwh", weekend_map_win_rate),
    "dwh_table_counts": Report("dwh", table_counts),
    "rel_top_maps": Report("rel", rel_top_maps),
    "rel_top_players": Report("rel", rel_top_players),
    "teams_per_match": Report("rel", teams_per_match),
    "rel_table_counts": Report("rel", table_counts),
}
