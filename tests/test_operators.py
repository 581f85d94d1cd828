"""Test the table operators against brute-force results, using many partitions and skewed keys."""

import random
from datetime import date
from itertools import combinations, groupby, product
from statistics import median

import pytest

from matchmart.operators import (
    aggregates,
    constraints,
    joins,
    keys,
    ordered,
    pairs,
    reshape,
)
from matchmart.sources.tables import create_small_dataframe
from tests.comparing import collect_rows, sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_surrogate_keys_are_consecutive_and_ordered_across_partitions(spark):
    names = [f"name {n}" for n in range(2000)] + ["\U0001f41d", "\uffee", "Zebra"]
    random.Random(0).shuffle(names)
    keyed_df = keys.assign_surrogate_keys(
        create_small_dataframe(spark, zip(names), "name string"), "name", "id", 7
    )
    assert sorted_rows(keyed_df) == list(enumerate(sorted(names), start=7))


def test_date_spine_has_no_gaps_over_centuries(spark):
    bounds = [(date(1500, 2, 27),), (None,), (date(1600, 3, 1),)]
    spine_df = keys.date_spine(
        create_small_dataframe(spark, bounds, "d date"), "d", "day"
    )
    ordinals = [day.toordinal() for (day,) in sorted_rows(spine_df)]
    assert ordinals == list(
        range(bounds[0][0].toordinal(), bounds[2][0].toordinal() + 1)
    )


@pytest.mark.parametrize("n_groups", [3, 12])
def test_unpivot_returns_one_row_per_index(spark, n_groups):
    indices = range(1, n_groups + 1)
    schema = "id int, " + ", ".join(f"v{n} string" for n in indices)
    wide_df = create_small_dataframe(
        spark, [(1, None, *(f"x{n}" for n in indices[1:]))], schema
    )
    long_df = reshape.unpivot_indexed(wide_df, "n", indices, value="v{}")
    assert sorted_rows(long_df) == [
        (1, 1, None),
        *((1, n, f"x{n}") for n in indices[1:]),
    ]


def test_repeat_rows_produces_exact_counts(spark):
    counts = [0, 1, 999, 1000, 1001, 25_000]
    repeated_df = reshape.repeat_rows(
        create_small_dataframe(spark, zip(counts), "n bigint"), "n"
    )
    assert sorted_rows(aggregates.count_by(repeated_df, ["n"])) == [
        (n, n) for n in counts[1:]
    ]


def test_runs_are_merged_across_partitions_of_skewed_key(spark):
    rng = random.Random(1)
    rows = [
        (1, ts, "a" if 300 < ts < 2500 else rng.choice("aab")) for ts in range(3000)
    ]
    rows += [(key, ts, rng.choice("ab")) for key in (0, 2, 3) for ts in range(40)]
    expected = []
    for key, key_rows in groupby(sorted(rows), lambda row: row[0]):
        for run_no, (value, run) in enumerate(
            groupby(key_rows, lambda row: row[2]), start=1
        ):
            times = [ts for _, ts, _ in run]
            expected.append((key, run_no, value, len(times), times[0], times[-1]))
    rng.shuffle(rows)
    df = create_small_dataframe(spark, rows, "key int, at int, value string")
    assert sorted_rows(ordered.find_runs(df, "key", ["at"], "value")) == expected


def test_ties_share_rank_and_leave_gaps(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice("aaab"), rng.randint(0, 4), rng.randint(-2, 2)) for _ in range(200)
    ]
    expected = [
        (*row, 1 + sum(other[0] == row[0] and other > row for other in rows))
        for row in rows
    ]
    df = create_small_dataframe(spark, rows, "key string, wins int, diff int")
    assert sorted_rows(ordered.rank_by(df, ["key"], "wins", "diff", "place")) == sorted(
        expected
    )


def test_median_from_histogram(spark):
    rng = random.Random(3)
    values = {key: [rng.randint(0, 6) for _ in range(key)] for key in range(1, 30)}
    values[0] = [2**31 - 1, 2**31 - 2]
    df = create_small_dataframe(
        spark, [(k, v) for k, vs in values.items() for v in vs], "k int, v int"
    )
    medians_df = ordered.with_median(
        aggregates.count_by(df, ["k", "v"]), ["k"], "v", "middle"
    )
    assert set(collect_rows(medians_df, "k", "middle")) == {
        (k, median(vs)) for k, vs in values.items()
    }


def test_generates_all_pairs_when_group_exceeds_block_size(spark):
    groups = {"big": range(70), "two": (3, 4), "one": (5,)}
    df = create_small_dataframe(
        spark, [(g, m) for g, ms in groups.items() for m in ms], "g string, m int"
    )
    expected = [(g, *pair) for g, ms in groups.items() for pair in combinations(ms, 2)]
    assert sorted_rows(
        pairs.generate_pairs_by_key(df, ["g"], "m", block_size=8)
    ) == sorted(expected)


def is_one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_one_edit_pairs_are_complete_and_unique(spark):
    texts = [
        "".join(letters)
        for n in range(5)
        for letters in product("aé\U0001f41d", repeat=n)
    ]
    texts += ["x" * 3000 + suffix for suffix in ("", "a", "b", "ba")]
    pairs_df = pairs.find_one_edit_pairs(
        create_small_dataframe(spark, zip(texts), "t string"), "t"
    )
    expected = [sorted(pair) for pair in combinations(texts, 2) if is_one_edit(*pair)]
    assert sorted(map(sorted, collect_rows(pairs_df))) == sorted(expected)


@pytest.mark.parametrize(
    "join",
    ["lookup_required", "lookup_optional", "keep_with_parent", "keep_without_parent"],
)
def test_skew_join_applies_when_other_side_is_aggregated(spark, join):
    facts_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 7, id) AS key", "id"
    )
    counts_df = aggregates.count_by(
        spark.range(5000).selectExpr("id % 1000 AS key"), ["key"]
    )
    joined_df = getattr(joins, join)(facts_df, counts_df, ["key"])
    joined_df.collect()
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_constraints_report_violations(spark):
    rows = [(1, 10, 1), (1, 11, 3), (2, None, None), (None, 12, 2), (None, 12, 3)]
    child_df = create_small_dataframe(spark, rows, "id int, parent int, slot int")
    parent_df = create_small_dataframe(spark, [(10,), (10,), (None,)], "id int")
    assert collect_rows(constraints.check_unique(child_df, ["id"])) == [(1, 2)]
    orphans_df = constraints.check_references(child_df, parent_df, {"parent": "id"})
    assert sorted_rows(orphans_df) == [(11, 1), (12, 2)]
    null_counts_df = constraints.check_not_null(child_df, ["id", "parent"])
    assert sorted_rows(null_counts_df) == [("id", 2), ("parent", 1)]
    assert collect_rows(constraints.check_domain(child_df, "slot", (1, 2))) == [(3, 2)]


def test_minimum_sample_size_is_inclusive(spark):
    counts_df = create_small_dataframe(
        spark, [("a", 49, 49), ("b", 25, 50)], "k string, w bigint, n bigint"
    )
    assert collect_rows(aggregates.mean_by(counts_df, ["k"], "w", "n", "rate", 50)) == [
        ("b", 0.5, 50)
    ]


def test_top_k_breaks_ties_by_code_point_with_nulls_last(spark):
    rows = [(name, 1) for name in (None, "apple", "\U0001f41d", "\uffee", "Zebra")] + [
        ("z", 2)
    ]
    top_df = aggregates.top_k(
        create_small_dataframe(spark, rows, "name string, n int"), "n", 5, "name"
    )
    assert [name for name, _ in collect_rows(top_df)] == [
        "z",
        "Zebra",
        "apple",
        "\uffee",
        "\U0001f41d",
    ]
