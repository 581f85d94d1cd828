"""Build a single table of either layer directly from a feed directory, with names alongside ids.

These queries preview a table without a refresh, so they include rows that would fail validation.
"""

from pyspark.sql import DataFrame, SparkSession

from matchmart.plans import cleaned, dimensions, normalized, warehouse
from matchmart.plans.catalog import DWH_TABLES, REL_TABLES
from matchmart.session import run_concurrently
from matchmart.sources.feeds import open_feeds
from matchmart.sources.tables import Tables


def _build_team_and_map_dimensions(
    spark: SparkSession, feeds: Tables
) -> tuple[DataFrame, DataFrame]:
    dims = run_concurrently(
        spark,
        {
            "teams": lambda: dimensions.teams(feeds),
            "maps": lambda: dimensions.maps(feeds),
        },
    )
    return dims["teams"], dims["maps"]


def _known(feeds: Tables) -> DataFrame:
    return cleaned.match_ids(feeds["picks"])


def _get_warehouse_match_ids(feeds: Tables) -> DataFrame:
    return warehouse.get_warehouse_match_ids(feeds["picks"])


def dim_team(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return every team name with its surrogate key."""
    return dimensions.teams(open_feeds(spark, feed_dir))


def dim_map(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return every map name with its surrogate key."""
    return dimensions.maps(open_feeds(spark, feed_dir))


def dim_event(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return every event id with its name from the players feed."""
    return dimensions.events(open_feeds(spark, feed_dir))


def rel_match(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the normalized match headers."""
    return REL_TABLES["match"].readable(normalized.match(open_feeds(spark, feed_dir)))


def rel_match_team(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the normalized association table between matches and teams."""
    feeds = open_feeds(spark, feed_dir)
    return REL_TABLES["match_team"].readable(
        normalized.match_team(feeds, dimensions.teams(feeds))
    )


def rel_match_map(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the normalized played maps."""
    feeds = open_feeds(spark, feed_dir)
    rows = normalized.match_map(feeds, _known(feeds), dimensions.maps(feeds))
    return REL_TABLES["match_map"].readable(rows)


def rel_veto_action(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the normalized bans, picks and deciders."""
    feeds = open_feeds(spark, feed_dir)
    rows = normalized.veto_action(
        normalized.match(feeds), *_build_team_and_map_dimensions(spark, feeds)
    )
    return REL_TABLES["veto_action"].readable(rows)


def rel_economy_round(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the normalized economy rounds for maps that have a result."""
    feeds = open_feeds(spark, feed_dir)
    rows = normalized.economy_round(feeds, _known(feeds), dimensions.maps(feeds))
    return REL_TABLES["economy_round"].readable(rows)


def rel_player(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the normalized players, one row per distinct id, name and country."""
    return normalized.player(open_feeds(spark, feed_dir))


def rel_player_map(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the normalized statistics per player and map."""
    feeds = open_feeds(spark, feed_dir)
    rows = normalized.player_map(
        feeds, _known(feeds), *_build_team_and_map_dimensions(spark, feeds)
    )
    return REL_TABLES["player_map"].readable(rows)


def fact_match(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the warehouse's denormalized match headers."""
    feeds = open_feeds(spark, feed_dir)
    return DWH_TABLES["fact_match"].readable(
        warehouse.fact_match(feeds, dimensions.teams(feeds))
    )


def fact_match_map(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the warehouse's played maps."""
    feeds = open_feeds(spark, feed_dir)
    rows = warehouse.fact_match_map(
        feeds, _get_warehouse_match_ids(feeds), dimensions.maps(feeds)
    )
    return DWH_TABLES["fact_match_map"].readable(rows)


def fact_veto_action(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the warehouse's bans, picks and deciders."""
    feeds = open_feeds(spark, feed_dir)
    rows = warehouse.fact_veto_action(
        feeds,
        _get_warehouse_match_ids(feeds),
        *_build_team_and_map_dimensions(spark, feeds)
    )
    return DWH_TABLES["fact_veto_action"].readable(rows)


def fact_economy_round(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the warehouse's economy rounds."""
    feeds = open_feeds(spark, feed_dir)
    rows = warehouse.fact_economy_round(
        feeds, _get_warehouse_match_ids(feeds), dimensions.maps(feeds)
    )
    return DWH_TABLES["fact_economy_round"].readable(rows)


def fact_player_map(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the warehouse's statistics per player and map."""
    feeds = open_feeds(spark, feed_dir)
    rows = warehouse.fact_player_map(
        feeds,
        _get_warehouse_match_ids(feeds),
        *_build_team_and_map_dimensions(spark, feeds)
    )
    return DWH_TABLES["fact_player_map"].readable(rows)


def dim_date(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the warehouse's date dimension."""
    headers = cleaned.matches_with_both_teams(open_feeds(spark, feed_dir)["picks"])
    return DWH_TABLES["dim_date"].readable(warehouse.dim_date(headers))


def dim_player(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the warehouse's player dimension."""
    feeds = open_feeds(spark, feed_dir)
    rows = warehouse.filter_to_warehouse_matches(
        cleaned.player_rows_with_team(feeds["players"]), feeds["picks"]
    )
    return warehouse.dim_player(cleaned.player_lines(rows))


def fact_team_map_result(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the star schema fact table with one row per team and played map."""
    feeds = open_feeds(spark, feed_dir)
    teams, maps = _build_team_and_map_dimensions(spark, feeds)
    played_maps = dimensions.with_map_id(cleaned.played_maps(feeds["results"]), maps)
    rows = warehouse.fact_team_map_result(
        warehouse.fact_match(feeds, teams), played_maps
    )
    return DWH_TABLES["fact_team_map_result"].readable(rows)


def fact_player_map_star(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the star schema fact table of player performance per map."""
    feeds = open_feeds(spark, feed_dir)
    player_rows = cleaned.player_rows_with_team(feeds["players"])
    # Join the match header before exploding each player row into per-map rows.
    rows_with_keys = warehouse.with_star_keys(
        player_rows, cleaned.dated_matches(feeds["picks"])
    )
    player_map_facts = warehouse.player_facts(
        rows_with_keys, *_build_team_and_map_dimensions(spark, feeds)
    )
    return DWH_TABLES["fact_player_map_star"].readable(
        warehouse.with_kill_measures(player_map_facts)
    )
