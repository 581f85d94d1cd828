"""Reachability in the match graph of teams and the shared-roster graph of players."""

from pyspark.sql import DataFrame

from matchmart.operators.aggregates import (
    count_by,
    distinct_non_null,
    aggregate_by,
    top_k,
)
from matchmart.operators.graphs import connected_components, hop_distances
from matchmart.operators.joins import lookup_required
from matchmart.operators.reshape import union_column_values
from matchmart.sources.scratch import materialize


def team_circuits(meetings: DataFrame) -> DataFrame:
    """Return each team's connected component (``circuit``), labeled by its minimum team name."""
    edges = materialize(distinct_non_null(meetings, "team_a", "team_b"))
    endpoints = union_column_values([(edges, edges.columns)], "team_name")
    components = connected_components(edges).toDF(
        "team_name", "circuit", "circuit_size"
    )
    return components.join(count_by(endpoints, ["team_name"], "opponents"), "team_name")


def teammate_distance(appearances: DataFrame) -> DataFrame:
    """Return teammate hop distances from the player with the most matches; null if unreachable."""
    appearances = materialize(appearances)
    match_counts = materialize(
        aggregate_by(appearances, ["player_id"], matches="count(DISTINCT match_id)")
    )
    source = top_k(match_counts, "matches", 1, "player_id").select("player_id")
    distances = hop_distances(materialize(_distinct_rosters(appearances)), source)
    all_players = match_counts.select("player_id", source.scalar().alias("source_id"))
    return all_players.join(
        distances.withColumnRenamed("node", "player_id"), "player_id", "left"
    )


def _distinct_rosters(appearances: DataFrame) -> DataFrame:
    """Return one row per player and roster, deduplicating identical rosters across matches.

    A roster is keyed by a 128-bit XOR of its members' hashes, to avoid collecting it into an array.
    """
    match_team_keys = ("match_id", "team_name")
    roster_hashes = aggregate_by(
        appearances,
        match_team_keys,
        high="bit_xor(xxhash64(1, player_id))",
        low="bit_xor(xxhash64(2, player_id))",
    )
    members = distinct_non_null(
        lookup_required(appearances, roster_hashes, match_team_keys),
        "player_id",
        "high",
        "low",
    )
    return members.selectExpr("player_id", "struct(high, low) AS roster")
