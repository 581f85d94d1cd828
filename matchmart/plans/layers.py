"""Layer definitions: the builder for each table, and which tables must be written first."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from matchmart.operators.joins import hint_shuffle_join
from matchmart.plans import normalized, warehouse
from matchmart.plans.catalog import DWH_TABLES, REL_TABLES, TableSpec
from matchmart.plans.cleaned import ExcludedMatches
from matchmart.plans.dimensions import Dimensions
from matchmart.sources.tables import Tables

TableBuilders = dict[str, Callable[[], DataFrame]]
# Reads an already written table of the same layer by name.
TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Layer:
    """A set of tables that is published as a unit.

    ``from_feeds`` returns builders for the tables that depend only on the feeds and dimensions.
    ``from_stored`` returns builders for the rest, which read the first group back from storage.
    """

    name: str
    tables: Mapping[str, TableSpec]
    from_feeds: Callable[[Tables, Dimensions], TableBuilders]
    from_stored: Callable[[TableReader], TableBuilders] | None = None


def _get_normalized_builders(feeds: Tables, shared: Dimensions) -> TableBuilders:
    teams, maps, events, excluded_ids = shared
    match_filter = ExcludedMatches(excluded_ids.where("NOT known"))
    return {
        "team": lambda: teams,
        "map": lambda: maps,
        "event": lambda: events,
        "match": lambda: normalized.match(feeds),
        "match_team": lambda: normalized.match_team(feeds, teams),
        "match_map": lambda: normalized.match_map(feeds, match_filter, maps),
        "veto_action": lambda: normalized.veto_action(
            normalized.match(feeds), teams, maps
        ),
        "economy_round": lambda: normalized.economy_round(feeds, match_filter, maps),
        "player": lambda: normalized.player(feeds),
        "player_map": lambda: normalized.player_map(feeds, match_filter, teams, maps),
    }


def _get_warehouse_builders(feeds: Tables, shared: Dimensions) -> TableBuilders:
    teams, maps, events, excluded_ids = shared
    match_filter = ExcludedMatches(excluded_ids)
    return {
        "dim_team": lambda: teams,
        "dim_map": lambda: maps,
        "dim_event": lambda: events,
        "fact_match": lambda: warehouse.fact_match(feeds, teams),
        "fact_match_map": lambda: warehouse.fact_match_map(feeds, match_filter, maps),
        "fact_veto_action": lambda: warehouse.fact_veto_action(
            feeds, match_filter, teams, maps
        ),
        "fact_economy_round": lambda: warehouse.fact_economy_round(
            feeds, match_filter, maps
        ),
        "fact_player_map": lambda: warehouse.fact_player_map(
            feeds, match_filter, teams, maps
        ),
    }


def _get_star_builders(stored: TableReader) -> TableBuilders:
    def make_builder(
        build: Callable[..., DataFrame], *table_names: str
    ) -> Callable[[], DataFrame]:
        return lambda: build(*map(stored, table_names))

    def make_join_builder(
        build: Callable[..., DataFrame], detail_table: str
    ) -> Callable[[], DataFrame]:
        return lambda: build(
            hint_shuffle_join(stored(match_table)), stored(detail_table)
        )

    match_table = "fact_match"
    match_map_table = "fact_match_map"
    player_map_table = "fact_player_map"
    return {
        "dim_date": make_builder(warehouse.dim_date, match_table),
        "dim_player": make_builder(warehouse.dim_player, player_map_table),
        "fact_team_map_result": make_join_builder(
            warehouse.fact_team_map_result, match_map_table
        ),
        "fact_player_map_star": make_join_builder(
            warehouse.fact_player_map_star, player_map_table
        ),
    }


REL = Layer("rel", REL_TABLES, _get_normalized_builders)
DWH = Layer("dwh", DWH_TABLES, _get_warehouse_builders, _get_star_builders)
LAYERS = {layer.name: layer for layer in (REL, DWH)}
