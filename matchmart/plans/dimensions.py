"""Team, map and event dimensions shared by both layers.

They include every name and id found in any feed, even in rows that the other tables filter out.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from matchmart.functions.cells import clean_text
from matchmart.operators.aggregates import max_by_key, distinct_non_null
from matchmart.operators.joins import materialize_lookup, lookup_by_roles
from matchmart.operators.keys import assign_surrogate_keys
from matchmart.operators.reshape import derive_columns, union_column_values, union_all
from matchmart.plans.cleaned import excluded_match_ids, parse_feed
from matchmart.session import run_concurrently, in_background
from matchmart.sources.feeds import FEED_NAMES, MAP_SLOTS, VETO_STEPS
from matchmart.sources.scratch import materialize
from matchmart.sources.tables import Tables

TEAM_COLUMNS = {
    "picks": ("team_1", "team_2"),
    "results": ("team_1", "team_2"),
    "economy": ("team_1", "team_2"),
    "players": ("team", "opponent"),
}
MAP_COLUMNS = {
    "picks": tuple(step.column for step in VETO_STEPS),
    "results": ("_map",),
    "economy": ("_map",),
    "players": tuple(f"map_{slot}" for slot in MAP_SLOTS),
}


class Dimensions(NamedTuple):
    """The three shared dimensions, plus :func:`matchmart.plans.cleaned.excluded_match_ids`.

    A layer excludes far fewer matches than it keeps, so the excluded ids can be broadcast to
    avoid shuffling the wide feed rows.
    """

    teams: DataFrame
    maps: DataFrame
    events: DataFrame
    strays: DataFrame


def build_dimensions(spark: SparkSession, feeds: Tables) -> Dimensions:
    """Build the shared dimensions and excluded match ids once, for reuse by both layers."""
    with in_background(
        spark, lambda: materialize_lookup(excluded_match_ids(feeds))
    ) as excluded_future:
        cells = materialize(dimension_cells(feeds).distinct())

        def build_dimension(kind: str) -> DataFrame:
            names = cells.where(f"kind = '{kind}'").selectExpr(f"cell AS {kind}_name")
            names = distinct_names(names, f"{kind}_name")
            return materialize_lookup(
                assign_surrogate_keys(names, f"{kind}_name", f"{kind}_id")
            )

        dims = run_concurrently(
            spark, {kind: partial(build_dimension, kind) for kind in ("team", "map")}
        )
    event_rows = cells.where("kind = 'event'").selectExpr(
        "cell AS event_id", "event_name"
    )
    return Dimensions(
        dims["team"],
        dims["map"],
        _deduplicate_events(event_rows),
        excluded_future.result(),
    )


def dimension_cells(feeds: Tables) -> DataFrame:
    """Extract raw team, map and event values as ``cell`` and ``kind``, scanning each feed once."""

    def extract_cells(feed: str) -> DataFrame:
        team_columns = TEAM_COLUMNS[feed]
        map_columns = MAP_COLUMNS[feed]
        rows = feeds[feed].selectExpr(
            "event_name" if feed == "players" else "string(NULL) AS event_name",
            f"posexplode(array(event_id, {', '.join([*team_columns, *map_columns])})) AS (place, cell)",
        )
        kind_expr = (
            f"if(place = 0, 'event', if(place <= {len(team_columns)}, 'team', 'map'))"
        )
        return derive_columns(
            rows, kind=kind_expr, event_name="if(place = 0, event_name, NULL)"
        ).drop("place")

    return union_all(map(extract_cells, FEED_NAMES))


def distinct_names(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct trimmed, non-blank values of a raw name column."""
    return distinct_non_null(derive_columns(df, **{column: clean_text(column)}), column)


def team_names(feeds: Tables) -> DataFrame:
    """Return the distinct team names across the four feeds."""
    sources = [(feeds[feed], columns) for feed, columns in TEAM_COLUMNS.items()]
    return distinct_names(union_column_values(sources, "team_name"), "team_name")


def map_names(feeds: Tables) -> DataFrame:
    """Return the distinct map names across the four feeds, including veto column placeholders."""
    sources = [(feeds[feed], columns) for feed, columns in MAP_COLUMNS.items()]
    return distinct_names(union_column_values(sources, "map_name"), "map_name")


def teams(feeds: Tables) -> DataFrame:
    """Return :func:`team_names` with surrogate keys assigned from 1 in name order."""
    return assign_surrogate_keys(team_names(feeds), "team_name", "team_id")


def maps(feeds: Tables) -> DataFrame:
    """Return :func:`map_names` with surrogate keys assigned from 1 in name order."""
    return assign_surrogate_keys(map_names(feeds), "map_name", "map_id")


def event_names(players: DataFrame) -> DataFrame:
    """Return one row per event in the players feed, with its lexicographically last name, if any."""
    return _deduplicate_events(players.select("event_id", "event_name"))


def events(feeds: Tables) -> DataFrame:
    """Return every event id in the four feeds, with its name chosen as in :func:`event_names`."""
    unnamed_events = (
        feeds[feed].selectExpr("event_id", "string(NULL) AS event_name")
        for feed in ("picks", "results", "economy")
    )
    named_events = feeds["players"].select("event_id", "event_name")
    return _deduplicate_events(union_all([named_events, *unnamed_events]))


def _deduplicate_events(event_rows: DataFrame) -> DataFrame:
    # A string max needs a sort-based aggregate, so reduce the rows with a hash-based distinct first.
    parsed_events = parse_feed(
        event_rows.distinct(), "players", ["event_id"], only=["event_name"]
    )
    return max_by_key(parsed_events, ["event_id"], "event_name")


def with_team_ids(df: DataFrame, team_dim: DataFrame, **roles: str) -> DataFrame:
    """Add an id column for each team name column; a null name gets a null id."""
    return lookup_by_roles(df, team_dim, "team_name", "team_id", **roles)


def with_map_id(df: DataFrame, map_dim: DataFrame) -> DataFrame:
    """Add ``map_id`` by looking up each row's ``map_name``."""
    return lookup_by_roles(df, map_dim, "map_name", "map_id", map_id="map_name")
