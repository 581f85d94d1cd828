"""Key audits for the raw feeds: duplicate keys, orphan rows and rows dropped by each layer."""

from pyspark.sql import DataFrame

from matchmart.functions.cells import clean, text_or_unknown
from matchmart.operators.aggregates import count_by, sum_by, aggregate_by
from matchmart.operators.constraints import check_references, check_unique
from matchmart.operators.joins import reset_partitioning_info, lookup_optional
from matchmart.operators.reshape import derive_columns, drop_if_any_null, union_all
from matchmart.plans import cleaned
from matchmart.plans.cleaned import MATCH_KEY, PLAYED_MAP_KEY
from matchmart.sources.feeds import FEED_KEYS, FEED_NAMES, FEED_SCHEMAS
from matchmart.sources.scratch import materialize
from matchmart.sources.tables import Tables


def cleaned_key_exprs(feed: str) -> dict[str, str]:
    """Return cleaned key expressions under new column names, so the raw values are preserved."""
    return {
        f"_key_{column}": clean(column, FEED_SCHEMAS[feed][column])
        for column in FEED_KEYS[feed]
    }


def find_duplicate_keys(feeds: Tables) -> DataFrame:
    """Return the duplicate keys in each feed; ``n_versions`` is 1 if the rows are identical.

    Duplicates are detected from the key columns alone. Only their rows are compared in full.
    """
    key_columns = ["_feed", "_match_id", "_detail"]

    def build_keyed_rows(feed: str) -> DataFrame:
        match_id_expr, *detail_exprs = cleaned_key_exprs(feed).values()
        return feeds[feed].selectExpr(
            f"'{feed}' AS _feed",
            f"{match_id_expr} AS _match_id",
            (
                f"string({detail_exprs[0]}) AS _detail"
                if detail_exprs
                else "'' AS _detail"
            ),
            "struct(*) AS cells",
        )

    keyed_feeds = [build_keyed_rows(feed) for feed in FEED_NAMES]
    duplicate_keys = materialize(
        check_unique(
            union_all(df.select(*key_columns) for df in keyed_feeds), key_columns
        )
    )
    duplicate_rows = (
        reset_partitioning_info(df.join(duplicate_keys, key_columns, "left_semi"))
        for df in keyed_feeds
    )
    versions = union_all(
        count_by(df, [*key_columns, "cells"]).drop("cells") for df in duplicate_rows
    )
    return aggregate_by(
        versions, key_columns, n_rows="sum(n_rows)", n_versions="count(*)"
    ).toDF("feed", "match_id", "detail", "n_rows", "n_versions")


def find_player_identity_conflicts(players: DataFrame) -> DataFrame:
    """Return player ids with multiple raw names or countries, treating null as a distinct value.

    ``n_trimmed_versions`` counts the versions left after converting to warehouse display names.
    """
    player_rows = cleaned.parse_feed(players, "players", ["player_id"], only=[])
    return aggregate_by(
        count_by(player_rows, ["player_id", "player_name", "country"]),
        ["player_id"],
        n_versions="count(*)",
        n_names="count(DISTINCT struct(player_name))",
        n_countries="count(DISTINCT struct(country))",
        n_rows="sum(n_rows)",
        n_trimmed_versions=f"count(DISTINCT struct({text_or_unknown('player_name')}, country))",
    ).where("n_versions > 1")


def rows_per_match(
    feeds: Tables, feed_names: tuple[str, ...] = FEED_NAMES
) -> DataFrame:
    """Count rows per ``feed`` and match id, including null ids."""
    match_ids = union_all(
        cleaned.parse_feed(feeds[feed], feed, only=MATCH_KEY).selectExpr(
            f"'{feed}' AS feed", "match_id"
        )
        for feed in feed_names
    )
    return count_by(match_ids, ["feed", "match_id"])


def find_orphans(feeds: Tables) -> DataFrame:
    """Count orphans per match: rows with no match in picks and economy maps with no result."""
    detail_counts = drop_if_any_null(
        rows_per_match(feeds, ("results", "economy", "players")), "match_id"
    )
    known_match_ids = cleaned.matches(feeds["picks"]).select("match_id").distinct()
    without_match = detail_counts.join(
        known_match_ids, "match_id", "left_anti"
    ).selectExpr("feed || '_to_picks' AS reference_name", "match_id", "n_rows")
    without_result = check_references(
        cleaned.economy_maps(feeds["economy"]),
        cleaned.played_maps(feeds["results"]),
        {column: column for column in PLAYED_MAP_KEY},
    )
    return without_match.unionByName(
        derive_columns(
            sum_by(without_result, MATCH_KEY, "n_rows"),
            reference_name="'economy_to_results'",
        )
    )


def count_dropped_rows_by_layer(feeds: Tables) -> DataFrame:
    """Count feed rows by the last layer reached, based on their match's most complete picks row.

    ``no_id`` and ``no_picks`` rows reach no layer, ``rel_only`` rows are excluded from the
    warehouse because a team is missing, and ``undated`` rows are excluded from the ``star`` schema.
    """
    has_both_teams = "team_1 IS NOT NULL AND team_2 IS NOT NULL"
    layer_by_match = aggregate_by(
        cleaned.matches(feeds["picks"]),
        MATCH_KEY,
        fate=f"""CASE
            WHEN bool_or({has_both_teams} AND match_date IS NOT NULL) THEN 'star'
            WHEN bool_or({has_both_teams}) THEN 'undated'
            ELSE 'rel_only'
        END""",
    )
    classified_counts = derive_columns(
        lookup_optional(rows_per_match(feeds), layer_by_match, MATCH_KEY),
        fate="coalesce(fate, if(match_id IS NULL, 'no_id', 'no_picks'))",
    )
    return aggregate_by(
        classified_counts,
        ["feed", "fate"],
        n_rows="sum(n_rows)",
        n_matches="count(match_id)",
    )
