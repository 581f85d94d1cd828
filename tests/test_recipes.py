"""Test recipe edge cases against hand-calculated results."""

from datetime import date

import pytest

from matchmart.recipes import queries
from tests import made_up
from tests.comparing import collect_rows, sorted_rows


@pytest.fixture(scope="module")
def feed_dir(tmp_path_factory):
    picks = made_up.make_rows(
        "match_id date event_id left_over",
        ("1", "2019-01-01", "7", "Arena"),
        ("6", None, "7", " "),
        ("2", "2019-12-31", "7", "0.0"),
        ("4", "2021-01-03", "7", "Bridge"),
        ("4", "2021-01-03", "7", "Bridge"),
        ("5", "2021-01-03", "8"),
        ("3", "2020-12-31", "7"),
    )
    return made_up.write_feeds(
        tmp_path_factory.mktemp("recipes"),
        picks=[{**row, "team_1": "Ants", "team_2": "Bees"} for row in picks],
        players=[{"event_id": "7", "event_name": "League"}, {"event_id": "8"}],
    )


def test_weeks_are_not_merged_or_split_at_year_boundary(spark, feed_dir):
    assert sorted_rows(queries.event_weeks(spark, feed_dir)) == [
        (7, "League", date(2018, 12, 31), 1),
        (7, "League", date(2019, 12, 30), 1),
        (7, "League", date(2020, 12, 28), 2),
    ]


def test_deciders_exclude_placeholder_values(spark, feed_dir):
    deciders_df = queries.deciders_with_ids(spark, feed_dir)
    assert sorted_rows(deciders_df) == [("Arena", 1, 2), ("Bridge", 4, 3)]


def test_fixtures_are_sorted_by_date_descending_with_nulls_last(spark, feed_dir):
    fixtures = collect_rows(queries.latest_fixtures_first(spark, feed_dir))
    assert [row[0] for row in fixtures] == [4, 4, 5, 3, 2, 1, 6]


def test_duplicate_match_rows_are_counted_once(spark, feed_dir):
    monthly_counts = dict(collect_rows(queries.matches_per_month(spark, feed_dir)))
    assert monthly_counts == {
        "2019-01": 1,
        "2019-12": 1,
        "2020-12": 1,
        "2021-01": 2,
        None: 1,
    }
    for daily_query in (queries.match_days, queries.daily_volume):
        daily_counts = dict(
            collect_rows(daily_query(spark, feed_dir), "match_date", "matches")
        )
        assert daily_counts[date(2021, 1, 3)] == 2
