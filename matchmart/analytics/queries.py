"""Analytics queries that run against a feed directory."""

from pyspark.sql import DataFrame, SparkSession

from matchmart.analytics import economy, estimates, maps, players, teams, vetoes
from matchmart.plans import cleaned
from matchmart.plans.dimensions import event_names
from matchmart.reports.subtotals import aggregate_star_game_totals
from matchmart.sources.feeds import open_feeds


def head_to_head(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the head-to-head record for every pair of teams that have played each other."""
    return teams.head_to_head(
        cleaned.scored_maps(open_feeds(spark, feed_dir)["results"])
    )


def prematch_form(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each team's trailing 90-day form and rest days before each match."""
    return teams.prematch_form(cleaned.dated_scored_maps(open_feeds(spark, feed_dir)))


def team_win_streaks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each team's longest and current match win streaks."""
    return teams.win_streaks(cleaned.dated_scored_maps(open_feeds(spark, feed_dir)))


def event_standings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each event's standings, based on the games in the star schema's team fact table."""
    feeds = open_feeds(spark, feed_dir)
    return teams.event_standings(
        aggregate_star_game_totals(feeds), event_names(feeds["players"])
    )


def upsets_by_rank_gap(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return how often the lower-ranked team wins a map, by rank gap."""
    results_df = open_feeds(spark, feed_dir)["results"]
    return teams.upsets_by_rank_gap(
        cleaned.scored_maps(results_df), cleaned.match_summaries(results_df)
    )


def lineup_win_rates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the record of every five-player lineup that a team has fielded."""
    feeds = open_feeds(spark, feed_dir)
    lineups_df = cleaned.lineups(cleaned.appearances(feeds["players"]))
    return teams.lineup_win_rates(lineups_df, cleaned.scored_maps(feeds["results"]))


def map_side_balance(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the split of round wins between the CT and T sides per map and year."""
    feeds = open_feeds(spark, feed_dir)
    return maps.side_balance(cleaned.played_maps(feeds["results"]), feeds["picks"])


def map_pool_trend(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each map's monthly share of plays, including months when it wasn't played."""
    feeds = open_feeds(spark, feed_dir)
    return maps.pool_trend(cleaned.played_maps(feeds["results"]), feeds["picks"])


def veto_preferences(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return pick and ban rates per team and map."""
    return vetoes.pick_ban_rates(cleaned.matches(open_feeds(spark, feed_dir)["picks"]))


def own_pick_win_rate(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each team's win rate by who picked the map."""
    feeds = open_feeds(spark, feed_dir)
    scores_df = cleaned.scored_maps(feeds["results"])
    return vetoes.win_rate_by_pick_type(scores_df, cleaned.matches(feeds["picks"]))


def round_win_rate_by_spend(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the round win rate by both teams' equipment value."""
    economy_df = cleaned.economy_maps_with_distinct_teams(
        open_feeds(spark, feed_dir)["economy"]
    )
    return economy.win_rate_by_spend(economy_df)


def opening_round_conversion(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each team's pistol round wins and how often it also wins the next round."""
    economy_df = cleaned.economy_maps_with_distinct_teams(
        open_feeds(spark, feed_dir)["economy"]
    )
    return economy.opening_round_conversion(economy_df)


def map_comebacks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return maps that a team won after trailing by five rounds or more."""
    return economy.find_comebacks(
        cleaned.economy_maps_with_distinct_teams(open_feeds(spark, feed_dir)["economy"])
    )


def player_stats_cube(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return player totals by year, map and country, with all subtotals."""
    feeds = open_feeds(spark, feed_dir)
    dated_players_df = cleaned.with_match_date(
        cleaned.player_rows(feeds["players"]), feeds["picks"]
    )
    return players.stats_cube(cleaned.player_lines(dated_players_df))


def event_top_players(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the three top-rated players of each event."""
    players_df = cleaned.player_rows(open_feeds(spark, feed_dir)["players"])
    return players.event_top_players(cleaned.player_lines(players_df))


def player_team_stints(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each player's team history as date ranges."""
    feeds = open_feeds(spark, feed_dir)
    dated_appearances_df = cleaned.with_match_date(
        cleaned.appearances(feeds["players"]), feeds["picks"]
    )
    return players.build_team_stints(dated_appearances_df)


def teammate_pairs(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count the distinct matches and teams shared by each pair of teammates."""
    return players.teammate_pairs(
        cleaned.appearances(open_feeds(spark, feed_dir)["players"])
    )


def player_stat_outliers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return outliers in kills, assists and deaths relative to each player's median."""
    players_df = cleaned.player_rows(open_feeds(spark, feed_dir)["players"])
    return players.find_stat_outliers(cleaned.player_lines(players_df))


def approx_active_players(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate the number of active players per month, per year and overall."""
    feeds = open_feeds(spark, feed_dir)
    dated_players_df = cleaned.with_match_date(
        cleaned.player_rows(feeds["players"]), feeds["picks"]
    )
    return estimates.active_players(dated_players_df)


def approx_stat_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate per-map percentiles of rating, damage (ADR) and round contribution (KAST)."""
    players_df = cleaned.player_rows(open_feeds(spark, feed_dir)["players"])
    return estimates.stat_quantiles(cleaned.player_lines(players_df))


def approx_frequent_matchups(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return team pairs that account for at least 0.1% of all meetings."""
    return estimates.frequent_matchups(
        cleaned.meetings(open_feeds(spark, feed_dir)["picks"])
    )
