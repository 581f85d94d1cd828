"""Test that veto advice reflects historical results and generalizes to held-out matches."""

import pytest

from matchmart.functions.cells import clean_date
from matchmart.models import queries
from matchmart.models.veto_advice import get_past_fixtures
from matchmart.plans import cleaned
from matchmart.sources.feeds import VETO_STEPS, open_feeds
from matchmart.sources.tables import TableFolder, create_small_dataframe
from tests import made_up
from tests.comparing import fetch_reference_rows, collect_rows, sorted_rows

ADVICE_COLUMNS = ("team_name", "opponent_name", "pick_map", "ban_map")


def write_nine_map_feeds(feed_dir, *extra_picks):
    """Write feeds where Ants always win Arena and Bees Bridge, the two rarest maps in vetoes."""
    picks, results = [], []
    for match_id in range(20):
        header = {"match_id": str(match_id), "team_1": "Ants", "team_2": "Bees"}
        map_names = [
            *"CDEFGHI",
            *(("Arena", "Bridge") if match_id % 2 else ("0.0", "0.0")),
        ]
        veto = {
            step.column: name for step, name in zip(VETO_STEPS, map_names, strict=True)
        }
        picks.append({**header, **veto, "date": f"2021-01-{match_id + 1}"})
        for name, score in (
            ("Arena", 3),
            ("Bridge", 19),
            ("C", 3 + 16 * (match_id % 2)),
        ):
            results.append(
                {**header, "_map": name, "result_1": "16", "result_2": str(score)}
            )
    extra_rows = made_up.make_rows(
        "match_id date team_1 team_2 left_over", *extra_picks
    )
    return made_up.write_feeds(feed_dir, picks=picks + extra_rows, results=results)


def test_each_team_picks_best_of_nine_maps_and_bans_opponents_best(spark, tmp_path):
    advice_df = queries.veto_advice(spark, write_nine_map_feeds(tmp_path))
    ants, bees = sorted_rows(
        advice_df, *ADVICE_COLUMNS, "pick_win_chance", "ban_win_chance"
    )
    assert ants[:4] == ("Ants", "Bees", "Arena", "Bridge")
    assert bees[:4] == ("Bees", "Ants", "Bridge", "Arena")
    assert ants[4] > 0.9 and ants[5] < 0.1


@pytest.mark.parametrize("stray", ["2091-03-04", "1000-01-01", None])
def test_outlier_or_null_date_does_not_drop_fixtures_or_maps(spark, tmp_path, stray):
    feed_dir = write_nine_map_feeds(tmp_path, ("99", stray, "Ants", "Cats", "Z"))
    assert sorted_rows(queries.veto_advice(spark, feed_dir), *ADVICE_COLUMNS) == [
        ("Ants", "Bees", "Arena", "Bridge"),
        ("Ants", "Cats", "Arena", "Bridge"),
        ("Bees", "Ants", "Bridge", "Arena"),
        ("Cats", "Ants", "Bridge", "Arena"),
    ]


def test_accepts_custom_fixtures(spark, tmp_path):
    rows = [("Newts", "Bees")] * 2
    fixtures_df = create_small_dataframe(
        spark, rows, "team_name string, opponent_name string"
    )
    advice_df = queries.veto_advice(spark, write_nine_map_feeds(tmp_path), fixtures_df)
    assert collect_rows(advice_df, *ADVICE_COLUMNS) == [
        ("Newts", "Bees", "Arena", "Bridge")
    ]


def test_advice_covers_all_historical_matchups(spark, sample_dir):
    matchups = fetch_reference_rows(
        sample_dir, "match_rows", "team_1, team_2", "team_1 <> team_2"
    )
    actual = sorted_rows(
        queries.veto_advice(spark, sample_dir), "team_name", "opponent_name"
    )
    assert actual == sorted({*matchups, *(pair[::-1] for pair in matchups)})


def test_advised_picks_have_higher_holdout_win_rate_than_bans(
    spark, data_dir, tmp_path
):
    feeds = open_feeds(spark, str(data_dir / "sf0.1"))
    train_feeds = TableFolder(spark, str(tmp_path))
    train_filter = f"{clean_date('date')} < '2021-01-01'"
    train_feeds.write("picks", feeds["picks"].where(train_filter))
    train_feeds.write(
        "results", feeds["results"].join(train_feeds["picks"], "match_id", "left_semi")
    )
    holdout_fixtures_df = get_past_fixtures(feeds["picks"].where(f"NOT {train_filter}"))
    advice_df = queries.veto_advice(spark, train_feeds.path, holdout_fixtures_df)
    holdout_df = cleaned.team_maps(
        cleaned.dated_scored_maps(feeds).where("match_date >= '2021-01-01'")
    )
    joined_df = holdout_df.join(advice_df, ["team_name", "opponent_name"])
    pick_win_rate, ban_win_rate = joined_df.selectExpr(
        "avg(int(won)) FILTER (WHERE map_name = pick_map)",
        "avg(int(won)) FILTER (WHERE map_name = ban_map)",
    ).first()
    assert pick_win_rate > ban_win_rate + 0.05
