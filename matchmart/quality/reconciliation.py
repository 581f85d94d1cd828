"""Cross-feed reconciliation checks."""

from pyspark.sql import DataFrame

from matchmart.functions.cells import ColumnKind, clean_int
from matchmart.operators.aggregates import (
    max_by_key,
    drop_non_unique_keys,
    aggregate_by,
)
from matchmart.operators.joins import reset_partitioning_info, lookup_required
from matchmart.operators.reshape import derive_columns, drop_if_any_null, unpivot_sides
from matchmart.plans import cleaned
from matchmart.plans.cleaned import MATCH_KEY, PLAYED_MAP_KEY
from matchmart.sources.feeds import ROUND_WINNER_COLUMNS, columns_of_kind
from matchmart.sources.tables import Tables


def find_team_order_mismatches(feeds: Tables) -> DataFrame:
    """Return matches whose teams or team order differ between picks and results.

    The layers align the two feeds by slot, so a ``swapped`` match has its wins attributed to the
    wrong team. ``flagged`` indicates whether ``inverted_teams`` is set in picks.
    """

    def get_team_pairs(feed: str) -> DataFrame:
        columns = ("match_id", "team_1", "team_2")
        team_pairs = (
            cleaned.parse_feed(feeds[feed], feed, columns).select(*columns).distinct()
        )
        return team_pairs.toDF("match_id", f"{feed}_team_1", f"{feed}_team_2")

    mismatches = lookup_required(
        get_team_pairs("picks"), get_team_pairs("results"), MATCH_KEY
    ).where("picks_team_1 <> results_team_1 OR picks_team_2 <> results_team_2")
    is_swapped = "picks_team_1 = results_team_2 AND picks_team_2 = results_team_1"
    inversion_flags = aggregate_by(
        cleaned.matches(feeds["picks"]),
        MATCH_KEY,
        flagged="bool_or(inverted_teams <=> true)",
    )
    classified_mismatches = derive_columns(
        mismatches, verdict=f"if({is_swapped}, 'swapped', 'different')"
    )
    return lookup_required(
        reset_partitioning_info(classified_mismatches), inversion_flags, MATCH_KEY
    )


def reconcile_rounds_with_scores(feeds: Tables) -> DataFrame:
    """Return teams whose round wins in the economy feed differ from the reported regulation score.

    A map is compared only if it has exactly one row per feed and a winner label names either team.
    """
    reported_scores = cleaned.played_maps(feeds["results"]).selectExpr(
        *PLAYED_MAP_KEY,
        "team_1",
        "team_2",
        "bigint(ct_1) + t_1 AS reported_1",
        "bigint(ct_2) + t_2 AS reported_2",
    )
    round_winners = cleaned.economy_maps(feeds["economy"]).selectExpr(
        *PLAYED_MAP_KEY, f"array({', '.join(ROUND_WINNER_COLUMNS)}) AS winners"
    )
    joined = drop_non_unique_keys(reported_scores, PLAYED_MAP_KEY).join(
        drop_non_unique_keys(round_winners, PLAYED_MAP_KEY), list(PLAYED_MAP_KEY)
    )
    round_counts = derive_columns(
        joined.where("team_1 <> team_2"),
        counted_1="bigint(size(filter(winners, label -> label = team_1)))",
        counted_2="bigint(size(filter(winners, label -> label = team_2)))",
    )
    team_rounds = unpivot_sides(
        round_counts.where(
            "array_contains(winners, team_1) OR array_contains(winners, team_2)"
        ),
        team_name=("team_1", "team_2"),
        reported_rounds=("reported_1", "reported_2"),
        counted_rounds=("counted_1", "counted_2"),
    )
    return team_rounds.where("reported_rounds <> counted_rounds").select(
        *PLAYED_MAP_KEY, "team_name", "reported_rounds", "counted_rounds"
    )


def compute_economy_coverage(feeds: Tables) -> DataFrame:
    """Return the fraction of each event's played maps with at least one equipment value."""
    value_columns_sql = ", ".join(columns_of_kind("economy", ColumnKind.INTEGER))
    has_value = (
        f"exists(array({value_columns_sql}), cell -> {clean_int('cell')} IS NOT NULL)"
    )
    played_maps = cleaned.played_maps(feeds["results"]).selectExpr(
        *PLAYED_MAP_KEY, "true AS played", "false AS covered"
    )
    economy_maps = cleaned.economy_maps(feeds["economy"]).selectExpr(
        *PLAYED_MAP_KEY, "false AS played", f"{has_value} AS covered"
    )
    map_flags = max_by_key(
        played_maps.unionByName(economy_maps), PLAYED_MAP_KEY, "played", "covered"
    )
    match_events = max_by_key(cleaned.matches(feeds["picks"]), MATCH_KEY, "event_id")
    return aggregate_by(
        lookup_required(
            map_flags.where("played"),
            drop_if_any_null(match_events, "event_id"),
            MATCH_KEY,
        ),
        ["event_id"],
        played_maps="count(*)",
        covered_maps="count_if(covered)",
        coverage="count_if(covered) / count(*)",
    )
