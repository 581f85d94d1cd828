"""Typed views of the raw feeds, shared by the layers, the reports and the streams.

Views clean every column and rely on Spark to prune those a query doesn't use. Duplicate rows are
preserved unless a view states otherwise. Where a view accepts them, ``required`` drops rows that
are missing a value in any of those columns, and ``extra`` adds expressions over the raw row.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from matchmart.functions.cells import ColumnKind, clean, clean_int, has_value
from matchmart.operators.aggregates import max_by_key, aggregate_by, top_k_by
from matchmart.operators.joins import (
    hint_shuffle_join,
    reset_partitioning_info,
    lookup_required,
)
from matchmart.operators.reshape import (
    derive_columns,
    drop_if_any_null,
    unpivot_with_opponent,
    union_all,
    unpivot_groups,
    unpivot_indexed,
)
from matchmart.sources.feeds import (
    FEED_NAMES,
    FEED_SCHEMAS,
    MAP_SLOTS,
    PLAYER_STATS,
    ROUNDS,
    UNUSED_VETO_STEP,
    VETO_STEPS,
)
from matchmart.sources.tables import Tables

MATCH_KEY = ("match_id",)
PLAYED_MAP_KEY = ("match_id", "map_name")
TEAM_NAME_COLUMNS = ("team_1", "team_2")
SCORE_COLUMNS = (*TEAM_NAME_COLUMNS, "result_1", "result_2")
DELIVERY_ORDER = ("received_at", "delivery_id")
LINEUP_SIZE = 5
IS_NOT_PLACEHOLDER_MAP = f"map_name <> '{UNUSED_VETO_STEP}'"

_HAS_EQUIPMENT_VALUES = [
    has_value(column, ColumnKind.INTEGER) for column in ("t1_value", "t2_value")
]
_HAS_BOTH_TEAMS = "team_1 IS NOT NULL AND team_2 IS NOT NULL"


class ExcludedMatches(NamedTuple):
    """A match filter defined by the ids to exclude."""

    ids: DataFrame


MatchFilter = DataFrame | ExcludedMatches


def parse_feed(
    feed: DataFrame,
    name: str,
    required: Sequence[str] = (),
    only: Sequence[str] | None = None,
    **extra: str,
) -> DataFrame:
    """Parse the named feed using its schema, dropping rows missing any ``required`` value.

    If ``only`` is given, columns in neither ``only`` nor ``required`` stay unparsed. Columns outside
    the feed's schema are dropped, and ``extra`` adds expressions over the raw row.
    """
    schema = FEED_SCHEMAS[name]
    columns = {column: column for column in feed.columns if column in schema}
    for column in (*(schema if only is None else only), *required):
        columns[column] = clean(column, schema[column])
        if column in required and schema[column] is ColumnKind.ID:
            # The default is never used. It makes the id non-nullable, so joins skip the null check.
            columns[column] = f"coalesce({columns[column]}, -1)"
    if required:
        feed = feed.where(
            " AND ".join(has_value(column, schema[column]) for column in required)
        )
    return feed.selectExpr(
        *(f"{sql} AS {column}" for column, sql in (columns | extra).items())
    )


def matches(picks: DataFrame, *required: str) -> DataFrame:
    """Return picks rows with a match id, the source of truth for which matches exist."""
    return parse_feed(picks, "picks", ["match_id", *required]).withColumnRenamed(
        "date", "match_date"
    )


def matches_with_both_teams(picks: DataFrame) -> DataFrame:
    """Return the :func:`matches` with both team names, as required by the warehouse."""
    return matches(picks, "team_1", "team_2")


def match_ids(picks: DataFrame) -> DataFrame:
    """Return distinct match ids, with ``paired`` flagging the :func:`matches_with_both_teams`."""
    return aggregate_by(matches(picks), MATCH_KEY, paired=f"bool_or({_HAS_BOTH_TEAMS})")


def excluded_match_ids(feeds: Tables) -> DataFrame:
    """Return match ids from any feed that are not in :func:`matches_with_both_teams`.

    ``known`` is true if the id appears in the picks feed.
    """

    def extract_match_ids(feed: str) -> DataFrame:
        known_expr, paired_expr = (
            ("true", _HAS_BOTH_TEAMS) if feed == "picks" else ("false", "false")
        )
        parsed = parse_feed(
            feeds[feed],
            feed,
            MATCH_KEY,
            only=TEAM_NAME_COLUMNS if feed == "picks" else [],
        )
        return parsed.selectExpr(
            *MATCH_KEY, f"{known_expr} AS known", f"{paired_expr} AS paired"
        )

    ids = max_by_key(
        union_all(map(extract_match_ids, FEED_NAMES)), MATCH_KEY, "known", "paired"
    )
    return ids.where("NOT paired").drop("paired")


def filter_by_matches(df: DataFrame, match_filter: MatchFilter) -> DataFrame:
    """Keep rows whose match passes ``match_filter``. Input rows must have a match id."""
    if isinstance(match_filter, ExcludedMatches):
        return df.join(
            reset_partitioning_info(match_filter.ids), list(MATCH_KEY), "left_anti"
        )
    return df.join(reset_partitioning_info(match_filter), list(MATCH_KEY), "left_semi")


def dated_matches(picks: DataFrame) -> DataFrame:
    """Return the :func:`matches_with_both_teams` with a date, as required by the star schema."""
    return matches(picks, "team_1", "team_2", "date")


def meetings(picks: DataFrame) -> DataFrame:
    """Return the :func:`matches` between different teams, normalized so ``team_a < team_b``."""
    return derive_columns(
        matches(picks).where("team_1 <> team_2"),
        team_a="least(team_1, team_2)",
        team_b="greatest(team_1, team_2)",
    )


def with_match_date(df: DataFrame, picks: DataFrame) -> DataFrame:
    """Add the earliest picks date of each row's match; rows of undated matches are dropped."""
    match_dates = aggregate_by(matches(picks), MATCH_KEY, match_date="min(match_date)")
    date_lookup = hint_shuffle_join(drop_if_any_null(match_dates, "match_date"))
    return reset_partitioning_info(lookup_required(df, date_lookup, MATCH_KEY))


def veto_steps(matches_df: DataFrame, **team_patterns: str) -> DataFrame:
    """Return one row per veto step that has a map, with its index, type and ``team_name``.

    ``team_patterns`` adds columns for the acting team, with ``{}`` as a placeholder for ``team_1``
    or ``team_2``. The decider has no acting team, so its team columns are all null.
    """
    team_patterns = {"team_name": "{}", **team_patterns}
    steps = [
        {
            "action_idx": str(action_idx),
            "action_type": f"'{step.action_type}'",
            "map_name": step.column,
            **{
                name: pattern.format(step.team) if step.team else "NULL"
                for name, pattern in team_patterns.items()
            },
        }
        for action_idx, step in enumerate(VETO_STEPS, start=1)
    ]
    return drop_if_any_null(unpivot_groups(matches_df, steps), "map_name")


def used_veto_steps(matches_df: DataFrame) -> DataFrame:
    """Return the :func:`veto_steps`, excluding placeholders for unused steps."""
    return veto_steps(matches_df).where(IS_NOT_PLACEHOLDER_MAP)


def played_maps(results: DataFrame, *required: str, **extra: str) -> DataFrame:
    """Return results rows with a match id and a map."""
    parsed = parse_feed(results, "results", ["match_id", "_map", *required], **extra)
    return parsed.withColumnRenamed("_map", "map_name")


def late_map_results(deliveries: DataFrame) -> DataFrame:
    """Return teams, scores and delivery order for late-arriving results with a match id and map."""
    parsed = played_maps(
        deliveries,
        received_at="cast(received_at AS timestamp_ltz)",
        delivery_id="delivery_id",
    )
    return parsed.select(*PLAYED_MAP_KEY, *SCORE_COLUMNS, *DELIVERY_ORDER)


def match_summaries(results: DataFrame) -> DataFrame:
    """Aggregate results per match, taking the maximum map wins, ranks and winner label."""
    parsed = parse_feed(results, "results", MATCH_KEY)
    return max_by_key(
        parsed,
        MATCH_KEY,
        "match_winner",
        "map_wins_1",
        "map_wins_2",
        "rank_1",
        "rank_2",
    )


def scored_maps(results: DataFrame) -> DataFrame:
    """Return distinct played maps with two different teams and both scores."""
    valid_maps = played_maps(results, *SCORE_COLUMNS).where("team_1 <> team_2")
    return valid_maps.select(*PLAYED_MAP_KEY, *SCORE_COLUMNS).distinct()


def dated_scored_maps(feeds: Tables) -> DataFrame:
    """Return the :func:`scored_maps` of dated matches, with their ``match_date``."""
    return with_match_date(scored_maps(feeds["results"]), feeds["picks"])


def team_maps(scored_maps_df: DataFrame) -> DataFrame:
    """Unpivot :func:`scored_maps` into one row per map and team, with ``won`` and ``lost`` flags."""
    team_results = unpivot_with_opponent(
        scored_maps_df,
        {
            ("team_name", "opponent_name"): ("team_1", "team_2"),
            ("score_for", "score_against"): ("result_1", "result_2"),
        },
    )
    return derive_columns(
        team_results, won="score_for > score_against", lost="score_for < score_against"
    )


def economy_maps(economy: DataFrame, **extra: str) -> DataFrame:
    """Return economy rows with a match id and a map, leaving the round columns unparsed."""
    parsed = parse_feed(
        economy, "economy", ["match_id", "_map"], only=["team_1", "team_2"], **extra
    )
    return parsed.drop("event_id").withColumnRenamed("_map", "map_name")


def economy_maps_with_distinct_teams(economy: DataFrame) -> DataFrame:
    """Return the :func:`economy_maps` with two different teams."""
    return economy_maps(economy).where("team_1 <> team_2")


def economy_rounds(economy_df: DataFrame) -> DataFrame:
    """Return one row per round in which at least one team has an equipment value."""
    return _unpivot_rounds(economy_df, " OR ".join(_HAS_EQUIPMENT_VALUES))


def decided_rounds(economy_df: DataFrame) -> DataFrame:
    """Return rounds with both equipment values and either team as winner, adding ``team1_won``."""
    is_decided = " AND ".join(
        ["round_winner IN (team_1, team_2)", *_HAS_EQUIPMENT_VALUES]
    )
    return derive_columns(
        _unpivot_rounds(economy_df, is_decided), team1_won="round_winner = team_1"
    )


def _unpivot_rounds(economy_df: DataFrame, raw_condition: str) -> DataFrame:
    # Clean after the unpivot so the cleaning expression is compiled twice instead of sixty times.
    rounds = unpivot_indexed(
        economy_df,
        "round_number",
        ROUNDS,
        t1_value="r{}_t1",
        t2_value="r{}_t2",
        round_winner="r{}_winner",
    ).where(raw_condition)
    return derive_columns(
        rounds, t1_value=clean_int("t1_value"), t2_value=clean_int("t2_value")
    )


def player_rows(players: DataFrame, *required: str) -> DataFrame:
    """Return players rows with a player id and a match id, leaving the map slots unparsed."""
    id_cols = ("match_id", "player_id")
    parsed = parse_feed(
        players, "players", [*id_cols, *required], only=["event_id", "team"]
    )
    return parsed.withColumnRenamed("team", "team_name")


def player_rows_with_team(players: DataFrame) -> DataFrame:
    """Return the :func:`player_rows` that have a team."""
    return player_rows(players, "team")


def player_lines(players_df: DataFrame, *required: str) -> DataFrame:
    """Unpivot player rows into one row per map slot that has a map and the required statistics."""
    column_kinds = {"map_name": ColumnKind.NAME, **PLAYER_STATS}
    stat_patterns = {stat: f"m{{}}_{stat}" for stat in PLAYER_STATS}
    slots = unpivot_indexed(
        players_df, "map_slot", MAP_SLOTS, map_name="map_{}", **stat_patterns
    )
    valid_slots = slots.where(
        " AND ".join(has_value(c, column_kinds[c]) for c in ("map_name", *required))
    )
    return derive_columns(
        valid_slots,
        **{column: clean(column, kind) for column, kind in column_kinds.items()},
    )


def appearances(players: DataFrame) -> DataFrame:
    """Return the distinct combinations of player, match and team."""
    return (
        player_rows_with_team(players)
        .select("player_id", "match_id", "team_name")
        .distinct()
    )


def lineups(appearances_df: DataFrame) -> DataFrame:
    """Return each match and team with exactly five players; ``lineup`` lists their sorted ids."""
    group_keys = ("match_id", "team_name")
    # Six players are enough to rule out a lineup, so cap each group there to bound collect_list.
    capped_appearances = top_k_by(
        appearances_df, group_keys, "player_id", LINEUP_SIZE + 1, "player_id"
    )
    squads = aggregate_by(
        capped_appearances, group_keys, squad="sort_array(collect_list(player_id))"
    )
    return squads.where(f"size(squad) = {LINEUP_SIZE}").selectExpr(
        *group_keys, "array_join(cast(squad AS array<string>), ',') AS lineup"
    )
