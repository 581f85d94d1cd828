"""Test both layers and their reports against hand-calculated results for five matches."""

import pytest
from matchmart.plans import queries as tables
from matchmart.reports import published
from tests import made_up
from tests.comparing import collect_rows


def test_scores_are_assigned_by_slot_when_picks_feed_swaps_teams(spark, tmp_path):
    feeds = made_up.make_example_feeds()
    feeds["picks"][0] |= {"team_1": "Bees", "team_2": "Ants", "inverted_teams": "1"}
    results_df = tables.fact_team_map_result(
        spark, made_up.write_feeds(tmp_path, **feeds)
    )
    assert collect_rows(results_df.where("is_winner"), "team_name", "map_name") == [
        ("Bees", "Arena")
    ]
