"""Entity resolution for team names: find aliases that split one team's history across names."""

from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions.cells import clean_id, clean_text
from matchmart.operators.aggregates import (
    count_by,
    distinct_non_null,
    latest_by,
    sum_by,
    aggregate_by,
)
from matchmart.operators.graphs import connected_components
from matchmart.operators.joins import (
    reset_partitioning_info,
    keep_with_parent,
    keep_without_parent,
    lookup_optional,
    lookup_required,
    lookup_by_roles,
)
from matchmart.operators.ordered import over
from matchmart.operators.pairs import find_one_edit_pairs, generate_pairs_by_key
from matchmart.operators.reshape import (
    derive_columns,
    drop_if_any_null,
    unpivot_with_opponent,
    union_all,
    unpivot_columns,
)
from matchmart.plans import cleaned
from matchmart.plans.cleaned import LINEUP_SIZE, MATCH_KEY
from matchmart.plans.dimensions import TEAM_COLUMNS
from matchmart.sources.scratch import materialize, materialize_with_metrics
from matchmart.sources.tables import Tables

_PAIR_COLUMNS = ("first", "second")


def with_normalized_name(names: DataFrame) -> DataFrame:
    """Add ``folded``: the team name, NFKC-normalized, lowercased and trimmed of spaces and tabs."""

    # Spark has no built-in Unicode normalization. This UDF runs on distinct names only.
    @F.pandas_udf("string")
    def normalize_name(name: pd.Series) -> pd.Series:
        return name.str.normalize("NFKC").str.lower().str.strip(" \t")

    return names.withColumn("folded", normalize_name("team_name"))


def find_name_variants(names: DataFrame) -> DataFrame:
    """Return pairs of distinct names whose normalized forms have an edit distance of 0 or 1."""
    normalized_names = materialize(with_normalized_name(names))
    exact_pairs = generate_pairs_by_key(
        normalized_names, ["folded"], "team_name"
    ).selectExpr("first AS name_a", "second AS name_b", "0 AS distance")
    fuzzy_pairs = find_one_edit_pairs(
        normalized_names.select("folded").distinct(), "folded"
    )
    raw_name_pairs = lookup_by_roles(
        fuzzy_pairs, normalized_names, "folded", "team_name", x="first", y="second"
    )
    return exact_pairs.unionByName(
        raw_name_pairs.selectExpr(
            "least(x, y) AS name_a", "greatest(x, y) AS name_b", "1 AS distance"
        )
    )


def resolve_aliases(
    feeds: Tables, match_sheets: DataFrame | None = None, max_gap_days: int = 180
) -> DataFrame:
    """Map every team name to a ``canonical_name``, the most frequent name of that team.

    Names with the same normalized form are always merged. Other names require ``evidence``:

    ``same_match``   they are similar and share a side in at least half of the rarer name's matches;
    ``same_player``  they are one edit apart, and a player has appeared under both;
    ``rebrand``      most of one's last lineup is in the other's first, within ``max_gap_days``.

    Similar names with different rosters and overlapping date ranges, such as a club and its academy,
    are not merged. A misspelling links to only one name, and names that played each other are never
    merged transitively. ``results_late`` is used if present in the feeds, and ``match_sheets`` can
    supply more matches: ``match_id``, ``played_on``, ``team``, ``opponent`` and ``player_id``.
    """
    player_rows = cleaned.player_rows_with_team(feeds["players"]).select(
        "player_id", "match_id", "team_name"
    )
    date_rows = cleaned.matches(feeds["picks"]).select("match_id", "match_date")
    if match_sheets is not None:
        player_rows = player_rows.union(
            match_sheets.selectExpr("player_id", "match_id", clean_text("team"))
        )
        date_rows = date_rows.union(match_sheets.select("match_id", "played_on"))
    match_dates = materialize(
        aggregate_by(date_rows.dropna(), MATCH_KEY, match_date="min(match_date)")
    )
    mentions = materialize(_count_mentions(feeds, match_sheets))
    normalized_names = materialize(
        with_normalized_name(sum_by(mentions, ["team_name"], "mentions"))
    )

    def lookup_normalized_names(df: DataFrame, **roles: str) -> DataFrame:
        return lookup_by_roles(df, normalized_names, "team_name", "folded", **roles)

    sides = materialize(
        sum_by(
            lookup_normalized_names(mentions, name="team_name", rival="opponent_name"),
            ["match_id", "name", "rival"],
            "mentions",
        )
    )
    player_rows = lookup_normalized_names(player_rows.dropna(), name="team_name")
    appearances = materialize(
        player_rows.selectExpr("player_id", "match_id", "name AS team_name").distinct()
    )
    name_counts = sum_by(normalized_names, ["folded"], "mentions")
    opponent_pairs = materialize(
        distinct_non_null(sides.where("name <> rival"), "name", "rival").toDF(
            *_PAIR_COLUMNS
        )
    )
    rosters = materialize(count_by(appearances, ["team_name", "player_id"]))

    def exclude_pairs(excluded: DataFrame, pairs: DataFrame) -> DataFrame:
        return keep_without_parent(pairs, excluded, _PAIR_COLUMNS)

    candidates = _find_same_side_aliases(sides).unionByName(
        _find_typo_pairs(name_counts, rosters)
    )
    candidates = materialize(
        _orient_pairs_by_frequency(
            exclude_pairs(opponent_pairs, candidates), name_counts
        )
    )
    misspellings = exclude_pairs(
        _find_distinct_team_pairs(candidates, rosters, appearances, match_dates),
        candidates,
    )
    rebrands = exclude_pairs(
        opponent_pairs, _find_rebrands(appearances, match_dates, max_gap_days)
    )
    edges = materialize(_link_to_most_frequent(misspellings).unionByName(rebrands))
    return _assign_canonical_names(
        normalized_names,
        *_split_conflicting_components(edges, opponent_pairs, name_counts),
    )


def _count_mentions(feeds: Tables, match_sheets: DataFrame | None) -> DataFrame:
    """Count the occurrences of each team name per match and opponent, across all feeds."""
    team_columns = dict(TEAM_COLUMNS)
    if "results_late" in feeds:
        team_columns["results_late"] = TEAM_COLUMNS["results"]
    rows = union_all(
        feeds[feed].selectExpr(
            "match_id", f"{team_column} AS one", f"{opponent_column} AS other"
        )
        for feed, (team_column, opponent_column) in team_columns.items()
    )
    if match_sheets is not None:
        rows = rows.union(
            match_sheets.selectExpr("string(match_id)", "team", "opponent")
        )
    mention_counts = derive_columns(
        count_by(rows, rows.columns, "mentions"),
        match_id=clean_id("match_id"),
        one=clean_text("one"),
        other=clean_text("other"),
    )
    sides = unpivot_with_opponent(
        mention_counts, {("team_name", "opponent_name"): ("one", "other")}
    )
    return drop_if_any_null(sides, "team_name")


def _find_same_side_aliases(sides: DataFrame) -> DataFrame:
    """Find similar names that share a side in at least half of the rarer name's matches."""
    side_key = ["match_id", "rival"]
    valid_sides = drop_if_any_null(sides, *side_key)
    top_names = latest_by(valid_sides, side_key, ["mentions", "name"]).selectExpr(
        *side_key, "name AS second"
    )
    pairs = lookup_required(
        valid_sides.withColumnRenamed("name", "first"), top_names, side_key
    )
    sorted_pairs = derive_columns(
        pairs.where("first <> second"),
        first="least(first, second)",
        second="greatest(first, second)",
    )
    similar_pairs = aggregate_by(
        sorted_pairs, _PAIR_COLUMNS, together="count(DISTINCT match_id)"
    ).where(
        "levenshtein(first, second, 2) > 0 OR startswith(second, first || ' ')"
        " OR endswith(first, ' ' || second) OR endswith(second, ' ' || first)"
    )
    match_counts = aggregate_by(valid_sides, ["name"], n="count(DISTINCT match_id)")
    pair_counts = lookup_by_roles(
        similar_pairs, match_counts, "name", "n", n_first="first", n_second="second"
    )
    alias_pairs = pair_counts.where("2 * together >= least(n_first, n_second)")
    return alias_pairs.selectExpr(*_PAIR_COLUMNS, "'same_match' AS evidence")


def _find_distinct_team_pairs(
    pairs: DataFrame, rosters: DataFrame, appearances: DataFrame, match_dates: DataFrame
) -> DataFrame:
    """Find pairs with overlapping date ranges where ``first`` has a full, mostly separate roster."""
    pair_players = distinct_non_null(pairs, *_PAIR_COLUMNS).join(
        rosters.toDF("first", "player_id", "n"), "first"
    )
    other_rosters = rosters.toDF("second", "player_id", "n_other")
    roster_comparison = aggregate_by(
        lookup_optional(pair_players, other_rosters, ["second", "player_id"]),
        _PAIR_COLUMNS,
        differ=f"count(*) >= {LINEUP_SIZE} AND 2 * sum(nvl2(n_other, n, 0)) < sum(n)",
    )
    periods = aggregate_by(
        lookup_required(
            distinct_non_null(appearances, "team_name", "match_id"),
            match_dates,
            MATCH_KEY,
        ),
        ["team_name"],
        period="array(min(match_date), max(match_date))",
    )
    pair_periods = lookup_by_roles(
        roster_comparison, periods, "team_name", "period", a="first", b="second"
    )
    return pair_periods.where(
        "differ AND coalesce(a[0] <= b[1] AND b[0] <= a[1], true)"
    )


def _find_typo_pairs(name_counts: DataFrame, rosters: DataFrame) -> DataFrame:
    """Find pairs of names that are one edit apart and have a player in common."""
    rosters = rosters.select("team_name", "player_id")
    pairs = _orient_pairs_by_frequency(
        find_one_edit_pairs(name_counts, "folded"), name_counts
    )
    pair_players = pairs.join(rosters.toDF("first", "player_id"), "first")
    shared_players = keep_with_parent(
        pair_players, rosters.toDF("second", "player_id"), ["second", "player_id"]
    )
    return derive_columns(
        distinct_non_null(shared_players, *_PAIR_COLUMNS), evidence="'same_player'"
    )


def _find_rebrands(
    appearances: DataFrame, match_dates: DataFrame, max_gap_days: int
) -> DataFrame:
    """Find new names (``first``) whose first lineup includes most of an old name's last lineup."""
    lineups = reset_partitioning_info(
        lookup_required(cleaned.lineups(appearances), match_dates, MATCH_KEY)
    )
    first_last_lineups = aggregate_by(
        lineups,
        ["team_name"],
        debut="min(struct(match_date, lineup))",
        farewell="max(struct(match_date, lineup))",
    )
    subset_exprs = (
        f"concat_ws(',', {', '.join(f'seats[{index}]' for index in indices)})"
        for indices in combinations(range(LINEUP_SIZE), LINEUP_SIZE // 2 + 1)
    )
    lineup_subsets = (
        unpivot_columns(first_last_lineups, ("debut", "farewell"), "turn", "side")
        .selectExpr(
            "team_name", "turn", "side.match_date", "split(side.lineup, ',') AS seats"
        )
        .selectExpr("*", f"explode(array({', '.join(subset_exprs)})) AS core")
    )
    # Each majority subset of a lineup has at most one successor: the next name to debut with it.
    window = over(["core"], ["match_date", "turn", "team_name"])
    transitions = derive_columns(
        lineup_subsets, heir=f"lead(struct(team_name, turn, match_date)) {window}"
    ).where(
        "turn = 'farewell' AND heir.turn = 'debut'"
        f" AND datediff(heir.match_date, match_date) BETWEEN 1 AND {max_gap_days}"
    )
    rebrands = transitions.selectExpr(
        "heir.team_name AS first", "team_name AS second"
    ).distinct()
    return derive_columns(rebrands, evidence="'rebrand'")


def _orient_pairs_by_frequency(pairs: DataFrame, name_counts: DataFrame) -> DataFrame:
    """Order each pair so ``second`` is the more frequent name, and add its count as ``fame``."""
    pair_counts = lookup_by_roles(
        pairs, name_counts, "folded", "mentions", _first="first", _second="second"
    )
    is_ordered = "_first < _second OR (_first = _second AND first < second)"
    return derive_columns(
        pair_counts,
        first=f"if({is_ordered}, first, second)",
        second=f"if({is_ordered}, second, first)",
        fame="greatest(_first, _second)",
    )


def _link_to_most_frequent(pairs: DataFrame) -> DataFrame:
    """Link each possible misspelling to its most frequent candidate name only."""
    candidates = pairs.select(*_PAIR_COLUMNS, "fame", "evidence")
    return latest_by(candidates, ["first"], ["fame", "second"]).drop("fame")


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges.select(*_PAIR_COLUMNS)).selectExpr(
        "node AS folded", "component"
    )


def _split_conflicting_components(
    edges: DataFrame, opponent_pairs: DataFrame, name_counts: DataFrame
) -> tuple[DataFrame, ...]:
    """Return edges and components, disconnecting the rarer of any two opponents in a component."""
    components = materialize(_find_components(edges))
    pair_components = lookup_by_roles(
        opponent_pairs, components, "folded", "component", one="first", other="second"
    )
    conflicts = _orient_pairs_by_frequency(
        distinct_non_null(pair_components.where("one = other"), *_PAIR_COLUMNS),
        name_counts,
    )
    names_to_disconnect, metrics = materialize_with_metrics(
        conflicts.select("first"), n_names="count(*)"
    )
    if not metrics["n_names"]:
        return edges, components
    for endpoint in _PAIR_COLUMNS:
        edges = keep_without_parent(
            edges, names_to_disconnect.toDF(endpoint), [endpoint]
        )
    edges = materialize(edges)
    return edges, _find_components(edges)


def _assign_canonical_names(
    normalized_names: DataFrame, edges: DataFrame, components: DataFrame
) -> DataFrame:
    evidence_by_name = aggregate_by(
        edges.selectExpr(
            "explode(array(first, second)) AS folded", "first", "evidence"
        ),
        ["folded"],
        evidence="coalesce(max(if(folded = first, evidence, NULL)), max(evidence))",
    )
    name_components = derive_columns(
        lookup_optional(
            lookup_optional(normalized_names, components, ["folded"]),
            evidence_by_name,
            ["folded"],
        ),
        component="coalesce(component, folded)",
    )
    teams = aggregate_by(
        name_components,
        ["component"],
        best="min(struct(-mentions, team_name, folded))",
        team_mentions="sum(mentions)",
        team_names="count(*)",
    )
    return lookup_optional(name_components, teams, ["component"]).selectExpr(
        "team_name",
        "best.team_name AS canonical_name",
        """CASE WHEN team_name = best.team_name THEN 'canonical'
                WHEN folded = best.folded THEN 'same_form'
                ELSE evidence END AS evidence""",
        "mentions",
        "team_mentions",
        "team_names",
    )
