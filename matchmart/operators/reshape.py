"""Projections and unpivots that turn numbered columns into rows in a single scan."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions.cells import quoted

# A CASE on the group index lets Spark push column pruning down to the scan, which it cannot do
# through an array of structs. With many groups, however, the array is faster.
_MAX_CONDITIONAL_GROUPS = 10
_COPIES_PER_CHUNK = 1000


def derive_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns, given as SQL expressions over the input, in one projection."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def drop_if_any_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of the listed columns is null."""
    return df.where(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def drop_if_all_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where all of the listed columns are null."""
    return df.where(" OR ".join(f"{column} IS NOT NULL" for column in columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def unpivot_groups(df: DataFrame, groups: Sequence[Mapping[str, str]]) -> DataFrame:
    """Unpivot column groups into one row per input row and group.

    Each group maps the same output names to an input column or a SQL expression. Input columns
    that a group references directly are replaced by the outputs; all others repeat on each row.
    """
    output_cols = list(groups[0])
    replaced_cols = {
        *output_cols,
        *(expr for group in groups for expr in group.values()),
    }
    id_cols = [quoted(column) for column in df.columns if column not in replaced_cols]
    if len(groups) > _MAX_CONDITIONAL_GROUPS:
        structs = (
            ", ".join(f"{group[name]} AS {name}" for name in output_cols)
            for group in groups
        )
        return df.selectExpr(
            *id_cols, f"inline(array(struct({'), struct('.join(structs)})))"
        )

    def build_case_expr(name: str) -> str:
        cases = " ".join(
            f"WHEN {i} THEN {group[name]}" for i, group in enumerate(groups)
        )
        return f"CASE _group {cases} END AS {name}"

    group_indices = ", ".join(map(str, range(len(groups))))
    exploded = df.selectExpr("*", f"explode(array({group_indices})) AS _group")
    return exploded.selectExpr(*id_cols, *map(build_case_expr, output_cols))


def unpivot_indexed(
    df: DataFrame, index_col: str, indices: Iterable[int], **patterns: str
) -> DataFrame:
    """Unpivot numbered columns into one row per index; ``{}`` marks the index in each pattern."""
    groups = [
        {
            index_col: str(index),
            **{name: pattern.format(index) for name, pattern in patterns.items()},
        }
        for index in indices
    ]
    return unpivot_groups(df, groups)


def unpivot_sides(df: DataFrame, **pairs: tuple[str, str]) -> DataFrame:
    """Unpivot (slot 1, slot 2) column pairs into one row per ``team_slot``."""
    groups = [
        {
            "team_slot": f"{slot}S",
            **{name: pair[slot - 1] for name, pair in pairs.items()},
        }
        for slot in (1, 2)
    ]
    return unpivot_groups(df, groups)


def unpivot_with_opponent(
    df: DataFrame, pairs: Mapping[tuple[str, str], tuple[str, str]]
) -> DataFrame:
    """Unpivot into one row per team, with both its own and its opponent's values.

    ``pairs`` maps each (team, opponent) pair of output columns to its (slot 1, slot 2) inputs.
    """
    sides = {}
    for (team_col, opponent_col), (slot1_expr, slot2_expr) in pairs.items():
        sides[team_col] = (slot1_expr, slot2_expr)
        sides[opponent_col] = (slot2_expr, slot1_expr)
    return unpivot_sides(df, **sides)


def unpivot_columns(
    df: DataFrame, columns: Iterable[str], name_col: str, value_col: str
) -> DataFrame:
    """Unpivot the listed columns into (column name, value) rows."""
    return unpivot_groups(
        df, [{name_col: f"'{column}'", value_col: column} for column in columns]
    )


def union_column_values(
    sources: Iterable[tuple[DataFrame, Sequence[str]]], output_col: str
) -> DataFrame:
    """Stack columns from multiple DataFrames into one column, scanning each DataFrame once."""
    return union_all(
        df.selectExpr(f"explode(array({', '.join(columns)})) AS {output_col}")
        for df, columns in sources
    )


def repeat_rows(df: DataFrame, count_expr: str) -> DataFrame:
    """Repeat each row the number of times given by ``count_expr``.

    The copies are generated in chunks that are rebalanced across tasks, so even a billion copies
    of one row never end up in a single array or task.
    """
    with_counts = derive_columns(df, _times=count_expr).where("_times > 0")
    remaining_counts = f"sequence(_times, 1, -{_COPIES_PER_CHUNK})"
    chunks = with_counts.selectExpr("*", f"explode({remaining_counts}) AS _left")
    copies = chunks.hint("rebalance").selectExpr(
        "*",
        f"explode(array_repeat(0, int(least(_left, {_COPIES_PER_CHUNK})))) AS _copy",
    )
    return copies.drop("_times", "_left", "_copy")
