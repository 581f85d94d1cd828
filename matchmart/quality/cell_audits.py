"""Cell-level audits of values that are missing, altered by cleaning, malformed or unresolved."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchmart.functions.cells import (
    FALLIBLE_KINDS,
    ALLOWED_CHARACTERS,
    any_malformed,
    has_value,
)
from matchmart.operators.aggregates import count_by, aggregate_by, summarize_columns
from matchmart.operators.reshape import (
    derive_columns,
    union_all,
    unpivot_groups,
    unpivot_columns,
)
from matchmart.sources.feeds import (
    FEED_NAMES,
    FEED_SCHEMAS,
    MAP_SLOTS,
    PLAYER_STATS,
    ROUND_WINNER_COLUMNS,
    columns_of_kind,
)
from matchmart.sources.tables import Tables

# A row missing any of these values is either dropped from a layer or blocks its publication.
REQUIRED_COLUMNS = {
    "picks": ("match_id", "date", "event_id", "team_1", "team_2"),
    "results": ("match_id", "_map"),
    "economy": ("match_id", "_map"),
    "players": ("match_id", "player_id", "team"),
}

_LABEL_STATUS_EXPR = """CASE
    WHEN label IS NULL OR trim(label) = '' THEN 'missing'
    WHEN label = team_1 THEN 'slot_1'
    WHEN label = team_2 THEN 'slot_2'
    WHEN trim(label) IN (team_1, team_2) THEN 'padded'
    WHEN trim(label) IN ('1', '2') THEN 'code'
    ELSE 'other'
END"""


def has_malformed_cell(feed: str) -> str:
    """Return a SQL predicate that is true when a raw row of the feed has a malformed cell.

    Statistics in a blank map slot are never read, so they are excluded from the check.
    """
    if feed != "players":
        return _any_malformed(feed, list(FEED_SCHEMAS[feed]))
    columns_by_slot = {
        slot: [f"m{slot}_{stat}" for stat in PLAYER_STATS] for slot in MAP_SLOTS
    }
    slot_columns = {
        column for columns in columns_by_slot.values() for column in columns
    }
    conditions = [
        _any_malformed(
            feed,
            [column for column in FEED_SCHEMAS[feed] if column not in slot_columns],
        ),
        *(
            f"coalesce(trim(map_{slot}), '') <> '' AND {_any_malformed(feed, columns)}"
            for slot, columns in columns_by_slot.items()
        ),
    ]
    return f"({' OR '.join(conditions)})"


def _any_malformed(feed: str, columns: Sequence[str]) -> str:
    columns_by_kind = {
        kind: [c for c in columns if FEED_SCHEMAS[feed][c] is kind]
        for kind in FALLIBLE_KINDS
    }
    conditions = (
        any_malformed(kind_columns, kind)
        for kind, kind_columns in columns_by_kind.items()
        if kind_columns
    )
    return f"({' OR '.join(conditions)})"


def audit_required_values(feeds: Tables) -> DataFrame:
    """Count the nulls in each required column, before and after parsing."""

    def count_missing(feed: str, columns: Sequence[str]) -> DataFrame:
        counts = aggregate_by(
            feeds[feed],
            [],
            n_rows="count(*)",
            **{f"raw_{column}": f"count({column})" for column in columns},
            **{
                f"read_{c}": f"count_if({has_value(c, FEED_SCHEMAS[feed][c])})"
                for c in columns
            },
        )
        row_exprs = [
            {
                "feed": f"'{feed}'",
                "column_name": f"'{column}'",
                "n_rows": "n_rows",
                "n_raw_null": f"n_rows - raw_{column}",
                "n_missing": f"n_rows - read_{column}",
            }
            for column in columns
        ]
        return unpivot_groups(counts, row_exprs).select(*row_exprs[0])

    return union_all(
        count_missing(feed, columns) for feed, columns in REQUIRED_COLUMNS.items()
    )


def audit_numeric_cleaning(feeds: Tables) -> DataFrame:
    """Count the null, emptied, malformed, altered and intact cells in each numeric column.

    *Altered* cells had characters stripped, which can change their value: ``16.0`` parses as 160.
    """
    outcomes = ("n_null", "n_emptied", "n_malformed", "n_altered", "n_intact")
    count_conditions = {name: f"outcome = {code}" for code, name in enumerate(outcomes)}
    audits = []
    for feed in FEED_NAMES:
        for kind, allowed_chars in ALLOWED_CHARACTERS.items():
            outcome_expr = f"""CASE
                WHEN cell IS NULL THEN 0
                WHEN NOT {has_value("cell", kind)} THEN if(cell RLIKE '[{allowed_chars}]', 2, 1)
                WHEN cell RLIKE '[^{allowed_chars}]' THEN 3
                ELSE 4
            END"""
            if columns := columns_of_kind(feed, kind):
                audit = summarize_columns(
                    feeds[feed], columns, {"outcome": outcome_expr}, **count_conditions
                )
                audits.append(audit.selectExpr(f"'{feed}' AS feed", "*"))
    return union_all(audits)


def audit_slot_labels(feeds: Tables) -> DataFrame:
    """Count winner and starting-side labels by resolved slot, or by why they fail to resolve."""
    team_exprs = {"team_1": "trim(team_1)", "team_2": "trim(team_2)"}
    map_labels = unpivot_columns(
        derive_columns(feeds["results"], **team_exprs),
        ("map_winner", "starting_ct", "match_winner"),
        "label_name",
        "label",
    ).select(*team_exprs, "label_name", "label")
    round_labels = derive_columns(feeds["economy"], **team_exprs).selectExpr(
        *team_exprs,
        "'round_winner' AS label_name",
        f"explode(array({', '.join(ROUND_WINNER_COLUMNS)})) AS label",
    )
    classified_labels = derive_columns(
        map_labels.unionByName(round_labels), verdict=_LABEL_STATUS_EXPR
    )
    return count_by(classified_labels, ["label_name", "verdict"], "n_cells")


def profile_columns(tables: Tables) -> DataFrame:
    """Count the rows, nulls, empty strings and characters in each column of all-string tables."""
    profiles = (
        summarize_columns(
            df,
            df.columns,
            {"size": "length(cell)"},
            n_rows="1",
            n_null="size IS NULL",
            n_empty="size = 0",
            n_chars="size",
        ).selectExpr(f"'{name}' AS table_name", "*")
        for name, df in tables.items()
    )
    return union_all(profiles)
