"""Test that models score the expected rows, beat a constant baseline and avoid target leakage."""

import re
from collections import Counter, defaultdict
from statistics import mean, median

import numpy as np
import pytest

from matchmart.models import queries
from matchmart.models.regression import fit_logistic
from matchmart.sources.feeds import ROUND_WINNER_COLUMNS
from tests import made_up
from tests.comparing import assert_same_rows, fetch_reference_rows, collect_rows


def log_loss(labels, probabilities):
    return -np.mean(
        np.log(np.where(labels, probabilities, 1 - np.asarray(probabilities)))
    )


def parse_match_id(row):
    return int(re.sub("[^0-9]", "", row["match_id"] or "") or -1)


def decided_rounds(feed_dir):
    key_counts = Counter(
        fetch_reference_rows(feed_dir, "typed_economy", "match_id, map_name")
    )
    rounds = fetch_reference_rows(
        feed_dir,
        "typed_rounds",
        "match_id, map_name, round_number, round_winner = team_1",
        "team_1 <> team_2 AND round_winner IN (team_1, team_2) AND t1_value >= 0 AND t2_value >= 0",
    )
    return [row for row in rounds if key_counts[row[:2]] == 1]


def test_round_model_beats_training_base_rate(spark, sample_dir):
    actual = collect_rows(queries.round_win_model(spark, sample_dir))
    base_rate = mean(row[3] for row in decided_rounds(sample_dir) if row[0] % 5)
    *_, labels, probabilities = zip(*actual, strict=True)
    assert log_loss(labels, probabilities) < 0.92 * log_loss(labels, base_rate)


def test_round_model_scores_held_out_rounds_without_target_leakage(
    spark, awkward_dir, tmp_path
):
    actual = collect_rows(queries.round_win_model(spark, awkward_dir))
    held_out = [row for row in decided_rounds(awkward_dir) if row[0] % 5 == 0]
    assert_same_rows([row[:4] for row in actual], held_out)
    assert all(0 < row[4] < 1 for row in actual)

    economy = made_up.read_rows(awkward_dir, "economy")
    for row in economy:
        if parse_match_id(row) % 5 == 0:
            team_1, team_2 = (
                (row[team] or "").strip(" ") for team in ("team_1", "team_2")
            )
            row |= {
                c: {team_1: team_2, team_2: team_1}.get(row[c])
                for c in ROUND_WINNER_COLUMNS
            }
    flipped = queries.round_win_model(
        spark, made_up.write_feeds(tmp_path, economy=economy)
    )
    assert_same_rows(
        collect_rows(flipped), [(*row[:3], not row[3], row[4]) for row in actual], 1e-9
    )


def dated_decided_maps(feed_dir):
    dates = dict(fetch_reference_rows(feed_dir, "match_dates"))
    maps = [
        row
        for row in fetch_reference_rows(feed_dir, "scored_maps")
        if row[0] in dates and row[4] != row[5]
    ]
    return maps, dates


def test_map_forecast_beats_training_base_rate(spark, sample_dir):
    maps, dates = dated_decided_maps(sample_dir)
    actual = collect_rows(queries.map_winner_forecast(spark, sample_dir))
    base_rate = mean(row[4] > row[5] for row in maps if dates[row[0]].year < 2021)
    labels = [row[4] > row[5] for row in actual]
    assert log_loss(labels, [row[6] for row in actual]) < 0.98 * log_loss(
        labels, base_rate
    )


def test_map_forecast_ignores_same_day_and_future_results(spark, awkward_dir, tmp_path):
    maps, dates = dated_decided_maps(awkward_dir)
    actual = collect_rows(queries.map_winner_forecast(spark, awkward_dir))
    assert_same_rows(
        [row[:6] for row in actual], [m for m in maps if dates[m[0]].year == 2021]
    )

    cutoff = sorted(dates[row[0]] for row in actual)[len(actual) // 2]
    results = made_up.read_rows(awkward_dir, "results")
    for row in results:
        if dates.get(parse_match_id(row), cutoff) >= cutoff:
            row["result_1"], row["result_2"] = row["result_2"], row["result_1"]
    picks = made_up.read_rows(awkward_dir, "picks")
    flipped_dir = made_up.write_feeds(tmp_path, picks=picks, results=results)
    flipped = collect_rows(queries.map_winner_forecast(spark, flipped_dir))
    before, after = (
        [(*r[:4], r[6]) for r in f if dates[r[0]] <= cutoff] for f in (actual, flipped)
    )
    assert_same_rows(after, before, 1e-9)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_pick_forecast_predicts_top_recency_weighted_prior_pick(spark, request, folder):
    feed_dir = request.getfixturevalue(folder)
    dates = dict(fetch_reference_rows(feed_dir, "match_dates"))
    is_pick = "action_type = 'pick' AND team_name IS NOT NULL AND map_name <> '0.0'"
    picks = set(
        fetch_reference_rows(
            feed_dir, "veto_cells", "match_id, team_name, map_name", is_pick
        )
    )
    picks = [pick for pick in picks if pick[0] in dates]
    actual = collect_rows(queries.veto_pick_forecast(spark, feed_dir))
    assert_same_rows(
        [row[:3] for row in actual], [p for p in picks if dates[p[0]].year == 2021]
    )
    for match_id, team, _, predicted in actual:
        prior_picks = [pick for pick in picks if dates[pick[0]] < dates[match_id]]
        weights = Counter()
        for prior_id, _, name in [
            pick for pick in prior_picks if pick[1] == team
        ] or prior_picks:
            weights[name] += 0.5 ** ((dates[match_id] - dates[prior_id]).days / 365)
        assert weights[predicted] == pytest.approx(max(weights.values()))
    if folder == "sample_dir":
        ((top_map, _),) = Counter(
            p[2] for p in picks if dates[p[0]].year < 2021
        ).most_common(1)
        assert sum(row[2] == row[3] for row in actual) > 1.2 * sum(
            row[2] == top_map for row in actual
        )


def complete_lines(feed_dir):
    key = "match_id, map_name, player_id"
    key_counts = Counter(fetch_reference_rows(feed_dir, "player_lines", key))
    is_complete = "COLUMNS('^(kills|assists|deaths|kast|adr)$') IS NOT NULL"
    rows = fetch_reference_rows(
        feed_dir, "player_lines", f"{key}, rating::DOUBLE", is_complete
    )
    return [row for row in rows if key_counts[row[:3]] == 1]


def test_estimated_ratings_halve_mean_baseline_error(spark, sample_dir):
    mean_rating = mean(
        r for m, _, _, r in complete_lines(sample_dir) if m % 5 and r is not None
    )
    actual = queries.estimate_missing_ratings(spark, sample_dir).where(
        "rating IS NOT NULL"
    )
    ratings, estimates = np.array(collect_rows(actual, "rating", "estimate")).T
    assert (
        np.abs(ratings - estimates).mean() < 0.5 * np.abs(ratings - mean_rating).mean()
    )


def test_ratings_are_estimated_without_target_leakage(spark, awkward_dir, tmp_path):
    actual = collect_rows(queries.estimate_missing_ratings(spark, awkward_dir))
    expected = [
        row for row in complete_lines(awkward_dir) if row[0] % 5 == 0 or row[3] is None
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert np.isfinite([row[4] for row in actual]).all()

    players = made_up.read_rows(awkward_dir, "players")
    for row in players:
        if parse_match_id(row) % 5 == 0:
            row |= {"m1_rating": "9.0", "m2_rating": None}
    changed_dir = made_up.write_feeds(tmp_path, players=players)
    changed = queries.estimate_missing_ratings(spark, changed_dir)
    assert_same_rows(
        collect_rows(changed.drop("rating")),
        [(*row[:3], row[4]) for row in actual],
        1e-9,
    )


def test_player_styles_form_compact_clusters_of_exact_medians(spark, sample_dir):
    stats_by_player = defaultdict(list)
    columns = "player_id, kills, assists, deaths, adr"
    for player_id, *stats in fetch_reference_rows(sample_dir, "player_lines", columns):
        if None not in stats:
            stats_by_player[player_id].append(stats)
    expected = [
        (
            player_id,
            len(stats),
            *(float(median(values)) for values in zip(*stats, strict=True)),
        )
        for player_id, stats in stats_by_player.items()
        if len(stats) >= 30
    ]
    actual = collect_rows(queries.player_style_clusters(spark, sample_dir))
    assert_same_rows([row[:6] for row in actual], expected, 1e-12)

    points, labels = np.array([row[2:6] for row in actual]), np.array(
        [row[6] for row in actual]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert ((points - centroids[labels]) ** 2).sum() <= 0.55 * (points**2).sum()
    assert (distances.argmin(axis=1) == labels).mean() >= 0.9


def test_single_class_training_data_gives_constant_forecast(spark, tmp_path):
    feeds = made_up.make_example_feeds()
    feeds["economy"][0]["match_id"] = "5"
    feed_dir = made_up.write_feeds(tmp_path, **feeds)
    assert collect_rows(queries.map_winner_forecast(spark, feed_dir), "p_team1") == [
        (0.5,)
    ]
    assert collect_rows(queries.round_win_model(spark, feed_dir), "p_team1") == [
        (pytest.approx(1 / 3),)
    ]
    assert (
        collect_rows(queries.veto_pick_forecast(spark, feed_dir), "predicted_map")
        == [(None,)] * 2
    )


def test_logistic_regression_fits_on_ten_examples(spark):
    train_df = spark.range(10).selectExpr("id", "id IN (4, 6, 7, 8, 9) AS won")
    probability_expr = fit_logistic(train_df, "won", ["id", "id % 3", "0"])
    probabilities = [p for (p,) in collect_rows(train_df.selectExpr(probability_expr))]
    assert probabilities[0] < 0.1 and probabilities[-1] > 0.9
