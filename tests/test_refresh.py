"""Test that layers are published atomically and that rejected refreshes report the reason."""

import pytest

from matchmart.jobs import drills
from matchmart.plans.layers import DWH, REL
from tests import made_up
from tests.comparing import collect_rows


def test_rejected_refresh_preserves_previous_version(spark, example_dir, tmp_path):
    feeds = made_up.make_example_feeds()
    feeds["picks"].append({**feeds["picks"][0], "match_id": "m1"})
    duplicate_feed_dir = made_up.write_feeds(tmp_path / "feeds", **feeds)
    report_df = drills.simulate_second_refresh(
        spark, REL, example_dir, duplicate_feed_dir, str(tmp_path / "out")
    )
    outcome = {name: tuple(counts) for name, *counts in collect_rows(report_df)}
    assert outcome["match"] == (4, 5, False, 4)
    assert outcome["veto_action"] == (10, 15, False, 10)
    assert all(before == after for before, _, _, after in outcome.values())


def test_interrupted_refresh_is_not_published_and_can_be_retried(
    spark, example_dir, tmp_path
):
    outcome = collect_rows(
        drills.simulate_restart(spark, DWH, example_dir, str(tmp_path))
    )
    assert not any(visible for _, visible, _ in outcome)
    assert ("fact_team_map_result", False, 6) in outcome
    version_dirs = [
        path for path in (tmp_path / "dwh").iterdir() if path.name != "_published"
    ]
    n_partial, n_complete = sorted(
        len(list(path.glob("*.parquet"))) for path in version_dirs
    )
    assert 0 < n_partial < n_complete == 12
