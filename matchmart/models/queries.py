"""Entry points that train and apply each model on a feed directory."""

from pyspark.sql import DataFrame, SparkSession

from matchmart.models import forecasts, player_models, round_wins
from matchmart.models.veto_advice import recommend_vetoes, get_past_fixtures
from matchmart.plans import cleaned
from matchmart.sources.feeds import open_feeds


def round_win_model(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Predict team 1's win probability for each round of the holdout matches."""
    return round_wins.forecast_rounds(open_feeds(spark, feed_dir)["economy"])


def map_winner_forecast(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Predict team 1's win probability for each map of the latest year."""
    return forecasts.forecast_map_winners(open_feeds(spark, feed_dir))


def veto_pick_forecast(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Predict each team's map pick for each match of the latest year."""
    return forecasts.forecast_picks(open_feeds(spark, feed_dir)["picks"])


def estimate_missing_ratings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate player ratings from the other statistics for unrated maps and holdout matches."""
    rows = cleaned.player_rows(open_feeds(spark, feed_dir)["players"])
    return player_models.estimate_ratings(rows)


def player_style_clusters(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cluster regular players into four styles by median kills, assists, deaths and damage."""
    rows = cleaned.player_rows(open_feeds(spark, feed_dir)["players"])
    return player_models.cluster_play_styles(rows)


def veto_advice(
    spark: SparkSession, feed_dir: str, fixtures: DataFrame | None = None
) -> DataFrame:
    """Recommend a pick and a ban for each fixture, defaulting to all past pairings."""
    feeds = open_feeds(spark, feed_dir)
    if fixtures is None:
        fixtures = get_past_fixtures(feeds["picks"])
    return recommend_vetoes(
        fixtures, cleaned.scored_maps(feeds["results"]), cleaned.matches(feeds["picks"])
    )
