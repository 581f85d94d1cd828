"""Table schemas and constraints for the relational and warehouse layers."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from matchmart.functions.cells import DECIMAL_TYPE

SLOTS = (1, 2)

# Maps each surrogate key column to the name column it is generated from.
ID_TO_NAME_COLUMN = {
    "map_id": "map_name",
    "team_id": "team_name",
    "team1_id": "team1_name",
    "team2_id": "team2_name",
    "opponent_id": "opponent_name",
    "opponent_team_id": "opponent_name",
}


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key to the ``parent`` table. ``columns`` maps child columns to parent columns."""

    parent: str
    columns: Mapping[str, str]

    @property
    def rule(self) -> str:
        return f"in_{self.parent}({', '.join(self.columns)})"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints. ``key`` is the primary key (unique and non-null)."""

    schema: str
    key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    required: tuple[str, ...] = ()
    slots: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> dict[str, str]:
        """Column names mapped to their SQL types, in schema order."""
        return dict(field.split() for field in self.schema.split(", "))

    def stored(self, df: DataFrame) -> DataFrame:
        """Select and cast a builder's output to match the declared schema."""
        return _cast_columns(df, self.columns)

    def readable(self, df: DataFrame) -> DataFrame:
        """Format a builder's output for display: names next to surrogate keys, decimals as doubles."""
        columns = {}
        for name, sql_type in self.columns.items():
            columns[name] = "double" if sql_type == DECIMAL_TYPE else sql_type
            if name in ID_TO_NAME_COLUMN:
                columns[ID_TO_NAME_COLUMN[name]] = "string"
        return _cast_columns(df, columns)


def _cast_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        *(f"cast({name} AS {sql_type}) AS {name}" for name, sql_type in columns.items())
    )


def _foreign_key(parent: str, *shared_cols: str, **column_mapping: str) -> ForeignKey:
    return ForeignKey(
        parent, {**{column: column for column in shared_cols}, **column_mapping}
    )


_STATS_SCHEMA = (
    f"kills int, assists int, deaths int, kast {DECIMAL_TYPE}, adr {DECIMAL_TYPE}, "
    f"rating {DECIMAL_TYPE}"
)
_PLAYER_SCHEMA = "player_id bigint, player_name string, country string"

_TEAM_SPEC = TableSpec(
    "team_id bigint, team_name string",
    key=("team_id",),
    unique=(("team_name",),),
    required=("team_name",),
)
_MAP_SPEC = TableSpec(
    "map_id bigint, map_name string",
    key=("map_id",),
    unique=(("map_name",),),
    required=("map_name",),
)
_EVENT_SPEC = TableSpec("event_id bigint, event_name string", key=("event_id",))

REL_TABLES = {
    "team": _TEAM_SPEC,
    "map": _MAP_SPEC,
    "event": _EVENT_SPEC,
    "match": TableSpec(
        "match_id bigint, match_date date, event_id bigint, best_of int, system string, "
        "inverted_teams boolean",
        key=("match_id",),
        foreign_keys=(_foreign_key("event", "event_id"),),
    ),
    "match_team": TableSpec(
        "match_id bigint, team_slot smallint, team_id bigint, rank int, map_wins int, "
        "is_winner boolean",
        key=("match_id", "team_slot"),
        unique=(("match_id", "team_id"),),
        slots=("team_slot",),
        foreign_keys=(
            _foreign_key("match", "match_id"),
            _foreign_key("team", "team_id"),
        ),
    ),
    "match_map": TableSpec(
        "match_id bigint, map_id bigint, team1_score int, team2_score int, "
        "starting_ct_slot smallint, winner_slot smallint, "
        "team1_ct int, team1_t int, team2_ct int, team2_t int",
        key=("match_id", "map_id"),
        slots=("starting_ct_slot", "winner_slot"),
        foreign_keys=(_foreign_key("match", "match_id"), _foreign_key("map", "map_id")),
    ),
    "veto_action": TableSpec(
        "match_id bigint, action_idx int, action_type string, team_id bigint, map_id bigint",
        key=("match_id", "action_idx"),
        foreign_keys=(
            _foreign_key("match", "match_id"),
            _foreign_key("team", "team_id"),
            _foreign_key("map", "map_id"),
        ),
    ),
    "economy_round": TableSpec(
        "match_id bigint, map_id bigint, round_number int, team1_value int, team2_value int, "
        "winner_slot smallint, t1_start string, t2_start string",
        key=("match_id", "map_id", "round_number"),
        slots=("winner_slot",),
        foreign_keys=(_foreign_key("match_map", "match_id", "map_id"),),
    ),
    "player": TableSpec(_PLAYER_SCHEMA, key=("player_id",)),
    "player_map": TableSpec(
        "match_id bigint, map_id bigint, player_id bigint, team_id bigint, "
        f"opponent_team_id bigint, {_STATS_SCHEMA}",
        key=("match_id", "map_id", "player_id"),
        foreign_keys=(
            _foreign_key("match", "match_id"),
            _foreign_key("map", "map_id"),
            _foreign_key("player", "player_id"),
            _foreign_key("team", "team_id"),
            _foreign_key("team", opponent_team_id="team_id"),
        ),
    ),
}

_MATCH_MAP_FOREIGN_KEYS = (
    _foreign_key("fact_match", "match_id"),
    _foreign_key("dim_map", "map_id"),
)
_STAR_FOREIGN_KEYS = (
    _foreign_key("dim_date", "date_sk"),
    _foreign_key("dim_event", "event_id"),
    _foreign_key("dim_map", "map_id"),
    _foreign_key("dim_team", "team_id"),
)

DWH_TABLES = {
    "dim_team": _TEAM_SPEC,
    "dim_map": _MAP_SPEC,
    "dim_event": _EVENT_SPEC,
    "dim_date": TableSpec(
        "date_sk int, full_date date, day smallint, month smallint, year smallint, "
        "iso_dow smallint, iso_week smallint, is_weekend boolean",
        key=("date_sk",),
        unique=(("full_date",),),
        required=(
            "full_date",
            "day",
            "month",
            "year",
            "iso_dow",
            "iso_week",
            "is_weekend",
        ),
    ),
    "dim_player": TableSpec(
        _PLAYER_SCHEMA, key=("player_id",), required=("player_name",)
    ),
    "fact_match": TableSpec(
        "match_id bigint, match_date date, event_id bigint, team1_id bigint, team2_id bigint, "
        "best_of int, system string, inverted_teams boolean, match_winner string, "
        "map_wins_1 int, map_wins_2 int, rank_1 int, rank_2 int",
        key=("match_id",),
        foreign_keys=(
            _foreign_key("dim_event", "event_id"),
            _foreign_key("dim_team", team1_id="team_id"),
            _foreign_key("dim_team", team2_id="team_id"),
        ),
    ),
    "fact_match_map": TableSpec(
        "match_id bigint, map_id bigint, result_1 int, result_2 int, map_winner string, "
        "starting_ct string, ct_1 int, t_1 int, ct_2 int, t_2 int",
        key=("match_id", "map_id"),
        foreign_keys=_MATCH_MAP_FOREIGN_KEYS,
    ),
    "fact_veto_action": TableSpec(
        REL_TABLES["veto_action"].schema,
        key=("match_id", "action_idx"),
        foreign_keys=(*_MATCH_MAP_FOREIGN_KEYS, _foreign_key("dim_team", "team_id")),
    ),
    "fact_economy_round": TableSpec(
        "match_id bigint, map_id bigint, round_number int, t1_value int, t2_value int, "
        "round_winner string, t1_start string, t2_start string",
        key=("match_id", "map_id", "round_number"),
        foreign_keys=_MATCH_MAP_FOREIGN_KEYS,
    ),
    "fact_player_map": TableSpec(
        f"match_id bigint, map_id bigint, {_PLAYER_SCHEMA}, team_id bigint, "
        f"opponent_name string, {_STATS_SCHEMA}",
        key=("match_id", "map_id", "player_id"),
        foreign_keys=(*_MATCH_MAP_FOREIGN_KEYS, _foreign_key("dim_team", "team_id")),
    ),
    "fact_team_map_result": TableSpec(
        "match_id bigint, map_id bigint, event_id bigint, date_sk int, team_id bigint, "
        "opponent_id bigint, team_slot smallint, score_for int, score_against int, "
        "round_diff int, is_winner boolean",
        key=("match_id", "map_id", "team_id"),
        required=(
            "event_id",
            "date_sk",
            "opponent_id",
            "team_slot",
            "score_for",
            "score_against",
            "round_diff",
            "is_winner",
        ),
        slots=("team_slot",),
        foreign_keys=(
            *_STAR_FOREIGN_KEYS,
            _foreign_key("dim_team", opponent_id="team_id"),
        ),
    ),
    "fact_player_map_star": TableSpec(
        "match_id bigint, map_id bigint, event_id bigint, date_sk int, player_id bigint, "
        f"team_id bigint, {_STATS_SCHEMA}, kdiff int, kd_ratio double",
        key=("match_id", "map_id", "player_id"),
        required=("event_id", "date_sk", "team_id"),
        foreign_keys=(*_STAR_FOREIGN_KEYS, _foreign_key("dim_player", "player_id")),
    ),
}
