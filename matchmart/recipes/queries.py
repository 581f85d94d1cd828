"""Example queries, ordered by topic: cleaning, filters, joins, aggregation, reshaping, checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.functions import cells, dates, outcomes, ratios
from matchmart.functions.cells import ColumnKind
from matchmart.operators import aggregates, constraints, joins, keys, reshape
from matchmart.operators.aggregates import count_by, distinct_non_null, aggregate_by
from matchmart.operators.reshape import derive_columns
from matchmart.plans import cleaned, dimensions, warehouse
from matchmart.plans.cleaned import PLAYED_MAP_KEY
from matchmart.reports import published, subtotals
from matchmart.sources.feeds import FEED_NAMES, columns_of_kind, open_feeds

# The longest match is a best of five.
POSSIBLE_MAP_WINS = (0, 1, 2, 3)

_FIXTURE_COLUMNS = ("match_id", "match_date", "team_1", "team_2")


def _load_matches(spark: SparkSession, feed_dir: str) -> DataFrame:
    return cleaned.matches(open_feeds(spark, feed_dir)["picks"])


def _count_matches(match_rows: DataFrame, *group_columns: str) -> DataFrame:
    return aggregate_by(match_rows, group_columns, matches="count(DISTINCT match_id)")


def _load_played_maps(spark: SparkSession, feed_dir: str) -> DataFrame:
    return cleaned.played_maps(open_feeds(spark, feed_dir)["results"])


def _load_player_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    return cleaned.player_rows(open_feeds(spark, feed_dir)["players"])


def _profile_raw_values(
    df: DataFrame, columns: Sequence[str], kind: ColumnKind
) -> DataFrame:
    """Return each distinct raw ``cell`` in the columns with its count and cleaned value."""
    value_counts = count_by(
        reshape.union_column_values([(df, columns)], "cell"), ["cell"], "n_cells"
    )
    return derive_columns(value_counts, reading=cells.clean("cell", kind))


def team_spellings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Profile raw team names in the results feed alongside their cleaned values."""
    return _profile_raw_values(
        open_feeds(spark, feed_dir)["results"], ("team_1", "team_2"), ColumnKind.NAME
    )


def match_id_spellings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Profile raw match ids in the results feed alongside their cleaned join keys."""
    return _profile_raw_values(
        open_feeds(spark, feed_dir)["results"], ["match_id"], ColumnKind.ID
    )


def equipment_spellings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Profile raw equipment values alongside their parsed integers."""
    columns = columns_of_kind("economy", ColumnKind.INTEGER)
    return _profile_raw_values(
        open_feeds(spark, feed_dir)["economy"], columns, ColumnKind.INTEGER
    )


def statistic_spellings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Profile raw decimal player statistics alongside their parsed numbers."""
    columns = columns_of_kind("players", ColumnKind.DECIMAL)
    profile = _profile_raw_values(
        open_feeds(spark, feed_dir)["players"], columns, ColumnKind.DECIMAL
    )
    return derive_columns(profile, reading="double(reading)")


def flag_spellings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Profile raw ``inverted_teams`` values alongside their parsed booleans."""
    return _profile_raw_values(
        open_feeds(spark, feed_dir)["picks"], ["inverted_teams"], ColumnKind.FLAG
    )


def date_spellings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Profile raw match date strings alongside their parsed dates."""
    return _profile_raw_values(
        open_feeds(spark, feed_dir)["picks"], ["date"], ColumnKind.DATE
    )


def player_directory(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each player's display names and countries, replacing blanks with ``Unknown``."""
    display_exprs = {
        column: cells.text_or_unknown(column) for column in ("player_name", "country")
    }
    return count_by(
        derive_columns(_load_player_rows(spark, feed_dir), **display_exprs),
        ["player_id", *display_exprs],
    )


def match_days(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count matches per match date and add calendar attributes."""
    daily_counts = _count_matches(_load_matches(spark, feed_dir), "match_date")
    return derive_columns(daily_counts, **dates.calendar_parts("match_date"))


def event_date_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each event's first and last date key, for filtering the star schema fact tables."""
    date_key_expr = dates.date_key("match_date")
    return aggregate_by(
        _load_matches(spark, feed_dir),
        ["event_id"],
        first_sk=f"min({date_key_expr})",
        last_sk=f"max({date_key_expr})",
    )


def matches_per_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count matches per month, grouping undated matches under null."""
    with_month = derive_columns(
        _load_matches(spark, feed_dir), year_month=dates.month_label("match_date")
    )
    return _count_matches(with_month, "year_month")


def score_margins(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count played maps by map name and team 1's margin, which is null if a score is missing."""
    margins = derive_columns(
        _load_played_maps(spark, feed_dir), margin="result_1 - result_2"
    )
    return count_by(margins, ["map_name", "margin"], "maps")


def career_kill_ratios(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each player's ratio of total kills to total deaths."""
    player_stats = cleaned.player_lines(_load_player_rows(spark, feed_dir))
    totals = aggregates.sum_by(player_stats, ["player_id"], "kills", "deaths")
    return derive_columns(totals, kd_ratio=ratios.safe_ratio("kills", "deaths"))


def fixture_list(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each match's date, teams and the number of maps needed to win it."""
    return _load_matches(spark, feed_dir).selectExpr(
        *_FIXTURE_COLUMNS, "best_of div 2 + 1 AS maps_to_win"
    )


def noted_veto_systems(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count matches per veto system, excluding blank values."""
    return count_by(
        _load_matches(spark, feed_dir).where("trim(system) <> ''"),
        ["system"],
        "matches",
    )


def complete_side_scores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return played maps with non-null CT and T scores for both teams."""
    side_columns = ("ct_1", "t_1", "ct_2", "t_2")
    return reshape.drop_if_any_null(
        _load_played_maps(spark, feed_dir), *side_columns
    ).select(*PLAYED_MAP_KEY, *side_columns)


def ranked_maps(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return played maps in which at least one team has a rank."""
    rank_columns = ("rank_1", "rank_2")
    return reshape.drop_if_all_null(
        _load_played_maps(spark, feed_dir), *rank_columns
    ).select(*PLAYED_MAP_KEY, *rank_columns)


def weekend_matches(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return matches played on a Saturday or Sunday."""
    return (
        _load_matches(spark, feed_dir)
        .where(dates.is_weekend("match_date"))
        .select(*_FIXTURE_COLUMNS)
    )


def winners_by_starting_side(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count played maps by map name, starting CT slot and winning slot."""
    slot_exprs = {
        "starting_ct_slot": outcomes.resolve_slot("starting_ct", "team_1", "team_2"),
        "winner_slot": outcomes.resolve_slot("map_winner", "team_1", "team_2"),
    }
    return count_by(
        derive_columns(_load_played_maps(spark, feed_dir), **slot_exprs),
        ["map_name", *slot_exprs],
        "maps",
    )


def first_slot_wins_by_label(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count maps per slot 1 team by whether the winner label names it, its opponent or neither."""
    won_expr = outcomes.winner_by_name("map_winner", "team_1", "team_2")
    return count_by(
        derive_columns(_load_played_maps(spark, feed_dir), won=won_expr),
        ["team_1", "won"],
        "maps",
    )


def winners_against_scores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return played maps whose winner label names a team that did not win on score."""
    team_1_won = outcomes.winner_by_score("result_1", "result_2")
    team_2_won = outcomes.winner_by_score("result_2", "result_1")
    is_mismatch = f"NOT CASE map_winner WHEN team_1 THEN {team_1_won} WHEN team_2 THEN {team_2_won} END"
    mismatches = _load_played_maps(spark, feed_dir).where(is_mismatch)
    return mismatches.select(*PLAYED_MAP_KEY, *cleaned.SCORE_COLUMNS, "map_winner")


def deciders_with_ids(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each match's decider with its map id, excluding missing and placeholder maps."""
    deciders = _load_matches(spark, feed_dir).selectExpr(
        "match_id", "left_over AS map_name"
    )
    maps = dimensions.maps(open_feeds(spark, feed_dir))
    return joins.lookup_required(
        deciders.where(cleaned.IS_NOT_PLACEHOLDER_MAP).distinct(), maps, ["map_name"]
    )


def matches_with_event_names(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each match with its event name from the players feed, if available."""
    event_names = dimensions.event_names(open_feeds(spark, feed_dir)["players"])
    match_events = _load_matches(spark, feed_dir).select("event_id", "match_id")
    return joins.lookup_optional(match_events, event_names, ["event_id"])


def fixtures_with_team_ids(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each match with the dimension ids of both teams."""
    teams = dimensions.teams(open_feeds(spark, feed_dir))
    matches = _load_matches(spark, feed_dir)
    with_ids = dimensions.with_team_ids(
        matches, teams, team1_id="team_1", team2_id="team_2"
    )
    return with_ids.select(*_FIXTURE_COLUMNS, "team1_id", "team2_id")


def maps_with_economy(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return played maps that have a row in the economy feed."""
    economy_maps = cleaned.economy_maps(open_feeds(spark, feed_dir)["economy"])
    played_maps = _load_played_maps(spark, feed_dir).select(
        *PLAYED_MAP_KEY, *cleaned.SCORE_COLUMNS
    )
    return joins.keep_with_parent(played_maps, economy_maps, PLAYED_MAP_KEY)


def dated_results(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return scored maps with the date from their match header."""
    return cleaned.dated_scored_maps(open_feeds(spark, feed_dir))


def event_weeks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count warehouse matches per named event and week, using the event and date dimensions.

    Weeks are keyed by their Monday. A match with duplicate picks rows counts once per group.
    """
    feeds = open_feeds(spark, feed_dir)
    headers = cleaned.dated_matches(feeds["picks"])
    dwh = {
        "dim_event": dimensions.events(feeds),
        "dim_date": warehouse.dim_date(headers),
    }
    facts = derive_columns(headers, date_sk=dates.date_key("match_date"))
    enriched_facts = published.star_join(facts, dwh, "event_id", "date_sk")
    with_event_name = reshape.drop_if_any_null(enriched_facts, "event_name")
    with_week = derive_columns(
        with_event_name, week_start=dates.week_start("full_date")
    )
    return _count_matches(with_week, "event_id", "event_name", "week_start")


def squad_lists(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the distinct players who have played for each team."""
    return distinct_non_null(
        _load_player_rows(spark, feed_dir), "team_name", "player_id"
    )


def match_outcomes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each match's winner label, map wins and ranks, aggregated from its results rows."""
    return cleaned.match_summaries(open_feeds(spark, feed_dir)["results"])


def covered_period(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the earliest and latest match dates."""
    return keys.column_bounds(_load_matches(spark, feed_dir), "match_date")


def event_sizes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count player rows per event to show data skew in the largest feed."""
    return count_by(_load_player_rows(spark, feed_dir), ["event_id"])


def win_rate_by_format(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each team's map win rate per best-of format."""
    game_totals = subtotals.aggregate_star_game_totals(open_feeds(spark, feed_dir))
    return aggregates.mean_by(
        game_totals, ["team_name", "best_of"], "wins", "games", "win_rate"
    )


def team_ratings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the mean rating of each team's players over their rated maps."""
    player_stats = cleaned.player_lines(_load_player_rows(spark, feed_dir))
    totals = subtotals.aggregate_ratings(player_stats, "team_name")
    return aggregates.mean_by(
        totals, ["team_name"], "rating_sum", "maps_played", "avg_rating"
    )


def event_win_rates(
    spark: SparkSession, feed_dir: str, min_games: int = 20
) -> DataFrame:
    """Return each team's map win rate per event where it played at least ``min_games`` maps."""
    game_totals = subtotals.aggregate_star_game_totals(open_feeds(spark, feed_dir))
    group_columns = ["event_id", "team_name"]
    return aggregates.mean_by(
        game_totals, group_columns, "wins", "games", "win_rate", min_games
    )


def map_mentions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count each raw map name across all feeds. Rare values indicate misspellings."""
    feeds = open_feeds(spark, feed_dir)
    sources = [
        (feeds[feed], columns) for feed, columns in dimensions.MAP_COLUMNS.items()
    ]
    return count_by(reshape.union_column_values(sources, "cell"), ["cell"], "n_cells")


def rank_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each team's rank at the start of each played map."""
    team_ranks = reshape.unpivot_sides(
        _load_played_maps(spark, feed_dir),
        team_name=("team_1", "team_2"),
        rank=("rank_1", "rank_2"),
    )
    return team_ranks.select(*PLAYED_MAP_KEY, "team_slot", "team_name", "rank")


def maps_by_veto_step(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count veto actions by step, action type and map."""
    steps = cleaned.used_veto_steps(_load_matches(spark, feed_dir))
    return count_by(steps, ["action_idx", "action_type", "map_name"], "actions")


def spend_by_round(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the round count and each slot's total equipment value per round number."""
    rounds = cleaned.economy_rounds(
        cleaned.economy_maps(open_feeds(spark, feed_dir)["economy"])
    )
    agg_exprs = {
        "rounds": "count(*)",
        "t1_value": "sum(t1_value)",
        "t2_value": "sum(t2_value)",
    }
    return aggregate_by(rounds, ["round_number"], **agg_exprs)


def kills_by_map_slot(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each player's map count and kills for the first, second and third map of a match."""
    player_stats = cleaned.player_lines(_load_player_rows(spark, feed_dir))
    return aggregate_by(
        player_stats, ["player_id", "map_slot"], maps="count(*)", kills="sum(kills)"
    )


def team_results(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return one row per team for each scored map."""
    return cleaned.team_maps(
        cleaned.scored_maps(open_feeds(spark, feed_dir)["results"])
    )


def country_codes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the distinct player countries with surrogate keys assigned in name order."""
    countries = dimensions.distinct_names(
        open_feeds(spark, feed_dir)["players"], "country"
    )
    return keys.assign_surrogate_keys(countries, "country", "country_id")


def daily_volume(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count matches for every day in the date range, zero-filled to show gaps in a delivery."""
    daily_counts = _count_matches(_load_matches(spark, feed_dir), "match_date")
    calendar = keys.date_spine(daily_counts, "match_date", "match_date")
    return joins.lookup_optional(calendar, daily_counts, ["match_date"]).fillna(
        {"matches": 0}
    )


def latest_fixtures_first(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return all matches sorted by date descending, with nulls last."""
    return (
        _load_matches(spark, feed_dir)
        .select(*_FIXTURE_COLUMNS)
        .orderBy(F.desc("match_date"), "match_id")
    )


def busiest_players(spark: SparkSession, feed_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` players by row count in the players feed."""
    row_counts = count_by(_load_player_rows(spark, feed_dir), ["player_id"])
    return aggregates.top_k(row_counts, "n_rows", k, "player_id")


def double_booked_teams(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return team pairs listed more than once on the same date, regardless of match id."""
    matchups = cleaned.meetings(open_feeds(spark, feed_dir)["picks"])
    return constraints.check_unique(matchups, ["match_date", "team_a", "team_b"])


def maps_outside_the_veto(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return played maps that were neither a pick nor the decider in their match's veto."""
    selected_maps = cleaned.veto_steps(_load_matches(spark, feed_dir)).where(
        "action_type <> 'ban'"
    )
    key_mapping = {column: column for column in PLAYED_MAP_KEY}
    return constraints.check_references(
        _load_played_maps(spark, feed_dir), selected_maps, key_mapping
    )


def missing_scores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count nulls among played maps for each integer column of the results feed."""
    integer_columns = columns_of_kind("results", ColumnKind.INTEGER)
    return constraints.check_not_null(
        _load_played_maps(spark, feed_dir), integer_columns
    )


def impossible_map_wins(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return out-of-range map win counts, such as 20 parsed from the raw value ``2.0``."""
    team_map_wins = reshape.unpivot_sides(
        _load_played_maps(spark, feed_dir), map_wins=("map_wins_1", "map_wins_2")
    )
    return constraints.check_domain(team_map_wins, "map_wins", POSSIBLE_MAP_WINS)


def feed_sizes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the row count of each feed."""
    feeds = open_feeds(spark, feed_dir)
    return published.table_counts({feed: feeds[feed] for feed in FEED_NAMES})
