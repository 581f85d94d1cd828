"""Expected row counts for a load of the normalized model, computed without building its tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from matchmart.functions.cells import ColumnKind, clean_id, clean_text, has_value
from matchmart.operators.aggregates import count_by, aggregate_by
from matchmart.operators.joins import (
    hint_shuffle_join,
    reset_partitioning_info,
    lookup_required,
)
from matchmart.operators.reshape import union_all, unpivot_columns
from matchmart.plans import cleaned, dimensions, normalized
from matchmart.plans.cleaned import (
    MATCH_KEY,
    PLAYED_MAP_KEY,
    TEAM_NAME_COLUMNS,
    filter_by_matches,
)
from matchmart.sources.feeds import MAP_SLOTS, VETO_STEPS
from matchmart.sources.tables import Tables


def count_normalized_rows(feeds: Tables) -> DataFrame:
    """Return ``table_name`` and ``n_rows`` for each of the ten normalized tables.

    Tables derived from the same feed rows share one aggregation, using conditional counts instead
    of unpivoting. All detail rows are filtered against one shared set of match ids; rounds and
    player stats are pre-aggregated before the join.
    """
    known_match_ids = hint_shuffle_join(
        cleaned.match_ids(feeds["picks"]).select("match_id")
    )
    played_maps = reset_partitioning_info(
        filter_by_matches(cleaned.played_maps(feeds["results"]), known_match_ids)
    )
    round_counts = count_by(
        cleaned.economy_rounds(cleaned.economy_maps(feeds["economy"])), PLAYED_MAP_KEY
    )
    # Use an inner join: Spark may push a semi-join below the aggregation, but not an inner join.
    played_map_keys = hint_shuffle_join(played_maps.select(*PLAYED_MAP_KEY).distinct())
    matched_round_counts = lookup_required(
        round_counts, played_map_keys, PLAYED_MAP_KEY
    )
    slot_count_expr = _conditional_count_expr(
        has_value(f"map_{slot}", ColumnKind.NAME) for slot in MAP_SLOTS
    )
    player_map_counts = aggregate_by(
        cleaned.player_rows_with_team(feeds["players"]),
        MATCH_KEY,
        n_rows=slot_count_expr,
    )
    name_expr = (
        f"if(kind = 'event', string({clean_id('cell')}), {clean_text('cell')}) AS name"
    )
    dimension_values = (
        dimensions.dimension_cells(feeds).select("kind", "cell").distinct()
    )
    veto_conditions = (
        f"{step.column} IS NOT NULL AND {step.team or 1} IS NOT NULL"
        for step in VETO_STEPS
    )
    return union_all(
        (
            _count_rows_per_table(
                dimension_values.selectExpr("kind", name_expr).dropna().distinct(),
                **{
                    kind: f"count_if(kind = '{kind}')"
                    for kind in ("team", "map", "event")
                },
            ),
            _count_rows_per_table(
                normalized.match(feeds),
                match="count(*)",
                match_team=_conditional_count_expr(
                    f"{team} IS NOT NULL" for team in TEAM_NAME_COLUMNS
                ),
                veto_action=_conditional_count_expr(veto_conditions),
            ),
            _count_rows_per_table(played_maps, match_map="count(*)"),
            _count_rows_per_table(
                matched_round_counts, economy_round="coalesce(sum(n_rows), 0)"
            ),
            _count_rows_per_table(normalized.player(feeds), player="count(*)"),
            _count_rows_per_table(
                lookup_required(player_map_counts, known_match_ids, MATCH_KEY),
                player_map="coalesce(sum(n_rows), 0)",
            ),
        )
    )


def _conditional_count_expr(conditions: Iterable[str]) -> str:
    return f"coalesce(sum({' + '.join(f'int({condition})' for condition in conditions)}), 0)"


def _count_rows_per_table(df: DataFrame, **count_exprs: str) -> DataFrame:
    return unpivot_columns(
        aggregate_by(df, [], **count_exprs), count_exprs, "table_name", "n_rows"
    )
