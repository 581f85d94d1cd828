"""Schemas of the four raw feeds: their columns and the logical type of each string column."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from matchmart.functions.cells import ColumnKind
from matchmart.session import scale_parallelism
from matchmart.sources.files import StoragePath
from matchmart.sources.tables import TableFolder

ROUNDS = range(1, 31)
ROUNDS_PER_HALF = 15
MAP_SLOTS = (1, 2, 3)

# Placeholder value that some deliveries use for a skipped veto step.
UNUSED_VETO_STEP = "0.0"


class VetoStep(NamedTuple):
    """A veto column of the picks feed, with its action type and the team that took the action."""

    column: str
    action_type: str
    team: str | None


# Veto steps in step number order. Numbering starts at 1.
VETO_STEPS = (
    VetoStep("t1_removed_1", "ban", "team_1"),
    VetoStep("t2_removed_1", "ban", "team_2"),
    VetoStep("t1_removed_2", "ban", "team_1"),
    VetoStep("t2_removed_2", "ban", "team_2"),
    VetoStep("t1_removed_3", "ban", "team_1"),
    VetoStep("t2_removed_3", "ban", "team_2"),
    VetoStep("t1_picked_1", "pick", "team_1"),
    VetoStep("t2_picked_1", "pick", "team_2"),
    VetoStep("left_over", "decider", None),
)

PLAYER_STATS = {
    "kills": ColumnKind.INTEGER,
    "assists": ColumnKind.INTEGER,
    "deaths": ColumnKind.INTEGER,
    "kast": ColumnKind.DECIMAL,
    "adr": ColumnKind.DECIMAL,
    "rating": ColumnKind.DECIMAL,
}
ROUND_FIELDS = {
    "t1": ColumnKind.INTEGER,
    "t2": ColumnKind.INTEGER,
    "winner": ColumnKind.TEXT,
}
ROUND_COLUMNS = {
    f"r{n}_{field}": kind for n in ROUNDS for field, kind in ROUND_FIELDS.items()
}
ROUND_WINNER_COLUMNS = tuple(f"r{n}_winner" for n in ROUNDS)


def _columns_with_kind(kind: ColumnKind, columns: str) -> dict[str, ColumnKind]:
    return dict.fromkeys(columns.split(), kind)


FEED_SCHEMAS: Mapping[str, Mapping[str, ColumnKind]] = {
    "picks": {
        "match_id": ColumnKind.ID,
        "date": ColumnKind.DATE,
        "event_id": ColumnKind.ID,
        "best_of": ColumnKind.INTEGER,
        "system": ColumnKind.TEXT,
        "inverted_teams": ColumnKind.FLAG,
        **_columns_with_kind(ColumnKind.NAME, "team_1 team_2"),
        **_columns_with_kind(ColumnKind.NAME, "t1_removed_1 t1_removed_2 t1_removed_3"),
        **_columns_with_kind(ColumnKind.NAME, "t2_removed_1 t2_removed_2 t2_removed_3"),
        **_columns_with_kind(ColumnKind.NAME, "t1_picked_1 t2_picked_1 left_over"),
    },
    "results": {
        **_columns_with_kind(ColumnKind.ID, "match_id event_id"),
        **_columns_with_kind(ColumnKind.NAME, "team_1 team_2 _map"),
        **_columns_with_kind(ColumnKind.INTEGER, "result_1 result_2"),
        **_columns_with_kind(ColumnKind.TEXT, "map_winner starting_ct"),
        **_columns_with_kind(
            ColumnKind.INTEGER, "ct_1 t_1 ct_2 t_2 map_wins_1 map_wins_2 rank_1 rank_2"
        ),
        "match_winner": ColumnKind.TEXT,
    },
    "economy": {
        **_columns_with_kind(ColumnKind.ID, "match_id event_id"),
        **_columns_with_kind(ColumnKind.NAME, "team_1 team_2 _map"),
        **_columns_with_kind(ColumnKind.TEXT, "t1_start t2_start"),
        **ROUND_COLUMNS,
    },
    "players": {
        **_columns_with_kind(ColumnKind.ID, "match_id player_id"),
        **_columns_with_kind(ColumnKind.TEXT, "player_name country"),
        **_columns_with_kind(ColumnKind.NAME, "team opponent"),
        "event_id": ColumnKind.ID,
        **_columns_with_kind(ColumnKind.NAME, "event_name map_1 map_2 map_3"),
        **{
            f"m{n}_{stat}": kind
            for n in MAP_SLOTS
            for stat, kind in PLAYER_STATS.items()
        },
    },
}
FEED_NAMES = tuple(FEED_SCHEMAS)

# Key columns of each feed. Their cleaned values should uniquely identify a row.
FEED_KEYS = {
    "picks": ("match_id",),
    "results": ("match_id", "_map"),
    "economy": ("match_id", "_map"),
    "players": ("match_id", "player_id"),
}


def columns_of_kind(feed: str, kind: ColumnKind) -> list[str]:
    """Return the names of the feed's columns of the given kind."""
    return [
        column
        for column, column_kind in FEED_SCHEMAS[feed].items()
        if column_kind is kind
    ]


def standard_name(column: str) -> str:
    """Return the canonical column name. Some exports name round columns ``1_t1`` for ``r1_t1``."""
    return f"r{column}" if f"r{column}" in ROUND_COLUMNS else column


def with_standard_names(df: DataFrame) -> DataFrame:
    """Rename every column of a feed to its :func:`standard_name`."""
    names = [standard_name(column) for column in df.columns]
    return df if names == df.columns else df.toDF(*names)


class _FeedFolder(TableFolder):
    def __getitem__(self, name: str) -> DataFrame:
        return with_standard_names(super().__getitem__(name))


def scale_parallelism_for_feeds(feeds: TableFolder) -> TableFolder:
    """Call :func:`scale_parallelism` with the total size of the feeds and return ``feeds``."""
    paths = (StoragePath(feeds.spark, feeds.table_path(feed)) for feed in FEED_NAMES)
    scale_parallelism(feeds.spark, sum(path.size() for path in paths))
    return feeds


def open_feeds(spark: SparkSession, feed_dir: str) -> TableFolder:
    """Open the staged feeds as the name-to-DataFrame mapping that builders and reports expect."""
    return scale_parallelism_for_feeds(_FeedFolder(spark, feed_dir))
