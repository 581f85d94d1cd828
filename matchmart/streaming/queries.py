"""Queries that update a live table from a feed directory and return its contents.

Pass the same ``location`` on every run to process only the files added since the previous run.
Without one, the table is fully rebuilt in the shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from matchmart.functions.ratios import rounded_mean
from matchmart.operators.reshape import derive_columns
from matchmart.sources.feeds import open_feeds
from matchmart.sources.scratch import scratch_path
from matchmart.streaming import live_tables
from matchmart.streaming.arrivals import read_feed_stream


def _resolve_location(spark: SparkSession, location: str | None) -> str:
    return location or scratch_path(spark, "stream")


def stream_economy_rounds(
    spark: SparkSession, feed_dir: str, location: str | None = None
) -> DataFrame:
    """Return the rounds from all economy rows received so far."""
    economy = read_feed_stream(spark, feed_dir, "economy")
    picks = open_feeds(spark, feed_dir)["picks"]
    return live_tables.economy_rounds(
        economy, picks, _resolve_location(spark, location)
    ).catch_up()


def stream_team_win_rates(
    spark: SparkSession, feed_dir: str, location: str | None = None, min_games: int = 50
) -> DataFrame:
    """Return the current win rate of every team with at least ``min_games`` games."""
    results = read_feed_stream(spark, feed_dir, "results")
    picks = open_feeds(spark, feed_dir)["picks"]
    totals = live_tables.team_totals(
        results, picks, _resolve_location(spark, location)
    ).catch_up()
    return derive_columns(
        totals.where(f"games >= {min_games}"), win_rate=rounded_mean("wins", "games")
    )


def stream_match_results(
    spark: SparkSession,
    feed_dir: str,
    location: str | None = None,
    lanes: int | None = None,
) -> DataFrame:
    """Return the played maps for which both the picks row and the results row have arrived.

    For a new location, ``lanes`` sets the number of salt buckets per match in the join state.
    """
    picks = read_feed_stream(spark, feed_dir, "picks")
    results = read_feed_stream(spark, feed_dir, "results")
    return live_tables.match_results(
        picks, results, _resolve_location(spark, location), lanes
    ).catch_up()


def stream_latest_results(
    spark: SparkSession, feed_dir: str, location: str | None = None
) -> DataFrame:
    """Return the latest version of each played map from the late-arriving results."""
    deliveries = read_feed_stream(spark, feed_dir, "results_late")
    return live_tables.latest_results(
        deliveries, _resolve_location(spark, location)
    ).catch_up()


def stream_weekly_vetoes(
    spark: SparkSession, feed_dir: str, location: str | None = None
) -> DataFrame:
    """Return the ban, pick and decider counts per map and match week."""
    picks = read_feed_stream(spark, feed_dir, "picks")
    return live_tables.weekly_vetoes(
        picks, _resolve_location(spark, location)
    ).catch_up()


def stream_player_totals(
    spark: SparkSession, feed_dir: str, location: str | None = None
) -> DataFrame:
    """Return each player's career totals, deduplicating redelivered stat lines."""
    players = read_feed_stream(spark, feed_dir, "players")
    return live_tables.player_totals(
        players, _resolve_location(spark, location)
    ).catch_up()
