"""Test that approximate aggregates and samples stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from matchmart.analytics import estimates, queries
from matchmart.jobs import extract
from matchmart.jobs.queries import sample_whole_matches
from matchmart.sources.feeds import FEED_NAMES
from tests import made_up
from tests.comparing import fetch_reference_rows, collect_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def feed_dir(request):
    return request.getfixturevalue(request.param)


def test_active_players(spark, feed_dir):
    dates = dict(fetch_reference_rows(feed_dir, "match_dates"))
    players = defaultdict(list)
    for match_id, player_id in fetch_reference_rows(
        feed_dir, "typed_players", "match_id, player_id"
    ):
        if match_id in dates and player_id is not None:
            for period in (f"{dates[match_id]:%Y-%m}", f"{dates[match_id]:%Y}", "all"):
                players[period].append(player_id)
    actual = collect_rows(queries.approx_active_players(spark, feed_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        (p, len(ids)) for p, ids in players.items()
    )
    for period, _, estimate in actual:
        assert estimate == pytest.approx(len(set(players[period])), rel=0.05, abs=2)


def test_active_players_at_high_cardinality(spark):
    df = spark.range(600_000).selectExpr(
        "id % 400000 AS player_id",
        "make_date(2020, 1 + int(id div 300000), 1) AS match_date",
    )
    actual = dict(
        collect_rows(estimates.active_players(df), "period", "active_players")
    )
    expected = {"2020-01": 300_000, "2020-02": 300_000, "2020": 400_000, "all": 400_000}
    assert actual == pytest.approx(expected, rel=0.03)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, feed_dir):
    values = defaultdict(list)
    for map_name, *stats in fetch_reference_rows(
        feed_dir, "player_lines", "map_name, kast, adr, rating"
    ):
        for stat, value in zip(("kast", "adr", "rating"), stats, strict=True):
            if value is not None:
                values[map_name, stat].append(float(value))
    actual = collect_rows(queries.approx_stat_quantiles(spark, feed_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*k, len(v)) for k, v in values.items()
    )
    for map_name, stat, n, *quantiles in actual:
        ranked = sorted(values[map_name, stat])
        tolerance = 0.002 * n + 1
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(ranked, value) + 1
            max_rank = bisect_right(ranked, value)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * n <= max_rank + tolerance


def test_sample_includes_all_rows_of_each_sampled_match(spark, feed_dir):
    row_counts = Counter(fetch_reference_rows(feed_dir, "keyed_rows", "feed, match_id"))
    n_matches = len({match_id for _, match_id in row_counts} - {None})
    sampled_rows = collect_rows(sample_whole_matches(spark, feed_dir))
    assert abs(len(sampled_rows) - n_matches / 10) <= 1.5 * math.sqrt(n_matches) + 1
    for match_id, *counts in sampled_rows:
        assert match_id is not None
        assert counts == [row_counts[feed, match_id] for feed in FEED_NAMES]


def test_sample_preserves_values_and_ignores_row_order(spark, awkward_dir, tmp_path):
    feeds = {feed: made_up.read_rows(awkward_dir, feed)[::-1] for feed in FEED_NAMES}
    reversed_dir = made_up.write_feeds(tmp_path / "backwards", **feeds)
    original_sample = extract.sample_matches(spark, awkward_dir, str(tmp_path))
    reversed_sample = extract.sample_matches(spark, reversed_dir, str(tmp_path))
    for feed, rows in feeds.items():
        sampled_rows = Counter(collect_rows(original_sample[feed]))
        assert sampled_rows == Counter(collect_rows(reversed_sample[feed]))
        assert sampled_rows and not sampled_rows - Counter(
            tuple(row.values()) for row in rows
        )
