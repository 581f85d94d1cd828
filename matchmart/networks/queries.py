"""Entry points that run the iterative graph analyses on a feed directory."""

from pyspark.sql import DataFrame, SparkSession

from matchmart.networks import ratings, reach
from matchmart.plans import cleaned
from matchmart.sources.feeds import open_feeds


def team_circuits(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find the connected components of the match graph, within which win rates are comparable."""
    return reach.team_circuits(cleaned.meetings(open_feeds(spark, feed_dir)["picks"]))


def teammate_distance(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute each player's hop distance from the most active player in the teammate graph."""
    return reach.teammate_distance(
        cleaned.appearances(open_feeds(spark, feed_dir)["players"])
    )


def team_pagerank(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rank teams with PageRank, so wins over strong teams carry more weight."""
    return ratings.team_pagerank(
        cleaned.scored_maps(open_feeds(spark, feed_dir)["results"])
    )


def team_monthly_elo(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute each team's monthly Elo rating history."""
    return ratings.monthly_elo(cleaned.dated_scored_maps(open_feeds(spark, feed_dir)))


def team_strength_fit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Fit a Bradley-Terry strength for each team from all map wins and losses."""
    return ratings.fit_strengths(
        cleaned.scored_maps(open_feeds(spark, feed_dir)["results"])
    )
