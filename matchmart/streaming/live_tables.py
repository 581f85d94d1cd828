"""Live table definitions. Feed arguments are streaming DataFrames unless noted otherwise.

They use the same cleaning as the batch layers. There are no watermarks: a match can be delivered
months late and must still count, so arrival order and batch boundaries never change a result.
"""

from pyspark.sql import DataFrame, SparkSession

from matchmart.functions.dates import week_start
from matchmart.functions.ratios import safe_ratio
from matchmart.operators.aggregates import sum_by, aggregate_by
from matchmart.operators.joins import keep_with_parent
from matchmart.operators.reshape import derive_columns
from matchmart.plans import cleaned
from matchmart.plans.cleaned import (
    DELIVERY_ORDER,
    MATCH_KEY,
    PLAYED_MAP_KEY,
    SCORE_COLUMNS,
    TEAM_NAME_COLUMNS,
)
from matchmart.reports.subtotals import aggregate_game_totals
from matchmart.sources.files import StoragePath
from matchmart.sources.keyed_tables import id_ranges
from matchmart.sources.scratch import materialize
from matchmart.streaming.arrivals import deduplicate_stream
from matchmart.streaming.sinks import (
    AppendTable,
    LiveTable,
    RunningSumTable,
    UpsertTable,
)

DEFAULT_SALT_BUCKETS = 8


def economy_rounds(
    economy: DataFrame, static_picks: DataFrame, location: str
) -> LiveTable:
    """Build a table of one row per recorded round, for matches with both teams in ``static_picks``."""
    valid_matches = materialize(
        cleaned.matches_with_both_teams(static_picks).select(*MATCH_KEY)
    )
    economy_maps = keep_with_parent(
        cleaned.economy_maps(economy), valid_matches, MATCH_KEY
    )
    rounds = cleaned.economy_rounds(economy_maps).select(
        *PLAYED_MAP_KEY, "round_number", "t1_value", "t2_value", "round_winner"
    )
    return AppendTable(rounds, location)


def team_totals(
    results: DataFrame, static_picks: DataFrame, location: str
) -> LiveTable:
    """Build a table of games and wins per team, looking up team names in ``static_picks``."""
    headers = materialize(
        cleaned.dated_matches(static_picks).select(*MATCH_KEY, *TEAM_NAME_COLUMNS)
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return sum_by(
            aggregate_game_totals(headers, batch_df), ["team_name"], "games", "wins"
        )

    scores = cleaned.played_maps(results).select("match_id", "result_1", "result_2")
    return RunningSumTable(
        scores, location, ["team_name"], "pmod(hash(team_name), 8)", aggregate_batch
    )


def match_results(
    picks: DataFrame, results: DataFrame, location: str, salt_buckets: int | None = None
) -> LiveTable:
    """Join each played map to its match's date, event and teams, regardless of arrival order.

    Join state cannot be repartitioned later, so results are salted by ``origin`` into
    ``salt_buckets`` keys per match, and the match header is replicated to each. More buckets reduce
    skew from a hot match but keep more headers in state. The bucket count is persisted at the
    location and reused when the stream resumes.
    """
    salt_buckets = _resolve_salt_buckets(picks.sparkSession, location, salt_buckets)
    headers = cleaned.dated_matches(picks).selectExpr(
        "match_id",
        "match_date",
        "event_id",
        "team_1",
        "team_2",
        f"explode(sequence(0, {salt_buckets - 1})) AS lane",
    )
    joined = headers.join(salt_results(results, salt_buckets), ["match_id", "lane"])
    return AppendTable(joined.drop("lane"), location)


def salt_results(results: DataFrame, salt_buckets: int) -> DataFrame:
    """Return the scores of each played map, with the row's salt bucket in the ``lane`` column."""
    salted = cleaned.played_maps(results, lane=f"pmod(origin, {salt_buckets})")
    return salted.select(*PLAYED_MAP_KEY, "result_1", "result_2", "lane")


def _resolve_salt_buckets(
    spark: SparkSession, location: str, requested: int | None
) -> int:
    marker_dir = f"{location}/lanes"
    stored = [
        int(name) for name in StoragePath(spark, marker_dir).names() if name.isdigit()
    ]
    if not stored:
        stored = [requested or DEFAULT_SALT_BUCKETS]
        StoragePath(spark, f"{marker_dir}/{stored[0]}").create_empty()
    if requested not in (None, stored[0]):
        raise ValueError(
            f"The state at {location} is dealt over {stored[0]} lanes, not {requested}."
        )
    return stored[0]


def latest_results(deliveries: DataFrame, location: str) -> LiveTable:
    """Build a table of each played map's latest version and its count of distinct deliveries."""
    maps = aggregate_by(
        deduplicate_stream(cleaned.late_map_results(deliveries)),
        PLAYED_MAP_KEY,
        latest=f"max(struct({', '.join([*DELIVERY_ORDER, *SCORE_COLUMNS])}))",
        n_deliveries="count(*)",
    )
    current = maps.select(*PLAYED_MAP_KEY, "latest.*", "n_deliveries").drop(
        "received_at"
    )
    return UpsertTable(current, location, PLAYED_MAP_KEY, id_ranges("match_id"))


def weekly_vetoes(picks: DataFrame, location: str) -> LiveTable:
    """Build a table of ban, pick and decider counts per map and match week."""
    matches = derive_columns(
        cleaned.dated_matches(picks), week_start=week_start("match_date")
    )
    keys = ["week_start", "map_name"]
    counts = aggregate_by(
        cleaned.used_veto_steps(matches),
        keys,
        bans="count_if(action_type = 'ban')",
        picks="count_if(action_type = 'pick')",
        deciders="count_if(action_type = 'decider')",
    )
    return UpsertTable(counts, location, keys, "year(week_start)")


def player_totals(players: DataFrame, location: str) -> LiveTable:
    """Build a table of career totals per player. Duplicate stat lines count once, however late."""
    stat_lines = cleaned.player_lines(cleaned.player_rows(players)).select(
        "player_id", *PLAYED_MAP_KEY, "kills", "deaths", "rating"
    )
    totals = aggregate_by(
        deduplicate_stream(stat_lines),
        ["player_id"],
        maps_played="count(*)",
        kills="sum(kills)",
        deaths="sum(deaths)",
        avg_rating=safe_ratio("sum(rating)", "count(rating)"),
    )
    return UpsertTable(totals, location, ["player_id"], id_ranges("player_id"))
