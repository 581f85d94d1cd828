"""Test the iterative algorithms against pure Python reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import pytest

from matchmart.networks import queries, ratings, reach
from matchmart.operators.graphs import connected_components
from matchmart.sources.tables import create_small_dataframe
from tests.comparing import (
    assert_same_rows,
    fetch_reference_rows,
    collect_rows,
    sorted_rows,
)

SCORED_SCHEMA = "match_id bigint, map_name string, team_1 string, team_2 string, result_1 int, result_2 int"


def get_winner_loser_pairs(scored_maps):
    return [(a, b) if x > y else (b, a) for _, _, a, b, x, y in scored_maps if x != y]


def test_connected_components_on_chain_star_and_pair(spark):
    chain = random.Random(0).sample(range(100, 400), 300)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(500, 900)),
        (2, 1),
        (1, 2),
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a int, b int")
    )
    groups = [(1, 2), range(100, 400), [*range(500, 900), 1000]]
    assert sorted_rows(components_df) == [
        (node, min(g), len(g)) for g in groups for node in g
    ]


def test_pagerank(spark, awkward_dir):
    scored_maps = fetch_reference_rows(awkward_dir, "scored_maps") + [
        (0, "Arena", "Unbeaten", "Winless", 16, 0)
    ]
    edges = get_winner_loser_pairs(scored_maps)
    wins = Counter(w for w, _ in edges)
    losses = Counter(loser for _, loser in edges)
    teams = wins.keys() | losses.keys()
    scores = dict.fromkeys(teams, 1 / len(teams))
    for _ in range(20):
        contribs = dict.fromkeys(
            teams, sum(scores[t] for t in teams if not losses[t]) / len(teams)
        )
        for winner, loser in edges:
            contribs[winner] += scores[loser] / losses[loser]
        scores = {team: 0.15 / len(teams) + 0.85 * contribs[team] for team in teams}
    actual = collect_rows(
        ratings.team_pagerank(create_small_dataframe(spark, scored_maps, SCORED_SCHEMA))
    )
    assert_same_rows(
        actual, [(t, wins[t], losses[t], scores[t]) for t in teams], tolerance=1e-12
    )


def test_monthly_elo(spark, awkward_dir):
    months = {
        match_id: f"{day:%Y-%m}"
        for match_id, day in fetch_reference_rows(awkward_dir, "match_dates")
    }
    team_maps = fetch_reference_rows(awkward_dir, "team_maps")
    games = sorted((months[m], *rest) for m, _, *rest in team_maps if m in months)
    rating, expected = defaultdict(lambda: 1500.0), []
    for month, month_games in groupby(games, lambda game: game[0]):
        residuals = defaultdict(list)
        for _, team, opponent, won, lost in month_games:
            actual_score = 1 if won else 0 if lost else 0.5
            expected_score = 1 / (1 + 10 ** ((rating[opponent] - rating[team]) / 400))
            residuals[team].append(actual_score - expected_score)
        for team, values in residuals.items():
            rating[team] += 32 * min(1, 10 / len(values)) * sum(values)
            expected.append((month, team, len(values), rating[team]))
    assert_same_rows(
        collect_rows(queries.team_monthly_elo(spark, awkward_dir)), expected, 1e-12
    )


ONE_SIDED_RESULTS = [(n, "Arena", "Top", "Middle", 16, 0) for n in range(3000)]
ONE_SIDED_RESULTS += [
    (n, "Cave", "Middle", "Bottom", 16, 19 * (n % 50 == 0)) for n in range(1000)
]
ONE_SIDED_RESULTS += [
    (n, "Dune", "Left", "Right", 16, 19 * (n % 3 == 0)) for n in range(900)
]


@pytest.mark.parametrize("lopsided", [False, True])
def test_fit_strengths_converges_for_every_team(spark, awkward_dir, lopsided):
    scored_maps = (
        ONE_SIDED_RESULTS
        if lopsided
        else fetch_reference_rows(awkward_dir, "scored_maps")
    )
    fitted_rows = ratings.fit_strengths(
        create_small_dataframe(spark, scored_maps, SCORED_SCHEMA)
    ).collect()
    assert_fit_converged(fitted_rows, Counter(get_winner_loser_pairs(scored_maps)))


def test_fit_strengths_converges_on_long_one_sided_chain(spark):
    scored_df = spark.range(299 * 10_000).selectExpr(
        "string(id % 299) AS team_1",
        "string(id % 299 + 1) AS team_2",
        "16 result_1",
        "0 result_2",
    )
    fitted_rows = ratings.fit_strengths(scored_df, tolerance=0.0099).collect()
    assert_fit_converged(
        fitted_rows, {(str(team), str(team + 1)): 10_000 for team in range(299)}
    )


def assert_fit_converged(fitted_rows, wins_by_pair):
    strength = {row.team_name: row.strength for row in fitted_rows}
    maps = Counter()
    wins = Counter()
    expected = Counter()
    for (winner, loser), n in wins_by_pair.items():
        win_prob = 1 / (1 + math.exp(strength[loser] - strength[winner]))
        maps.update({winner: n, loser: n})
        wins[winner] += n
        expected.update({winner: n * win_prob, loser: n * (1 - win_prob)})
    assert strength.keys() == maps.keys()
    for team, n_maps, n_wins, team_strength, expected_wins in fitted_rows:
        assert (n_maps, n_wins) == (maps[team], wins[team])
        assert expected_wins == pytest.approx(expected[team])
        assert abs(n_wins - expected[team] - team_strength) <= 0.01 * n_maps


def test_teammate_distance(spark, awkward_dir):
    appearances = fetch_reference_rows(awkward_dir, "appearances")
    chain = [26, *range(1000, 1006)]
    appearances += [
        (p, -n, "Chain") for n, pair in enumerate(pairwise(chain)) for p in pair
    ]
    appearances += [(2000, -1, "Island"), (2001, -1, "Island")]
    rosters = defaultdict(set)
    matches = defaultdict(set)
    for player, match_id, team in appearances:
        rosters[match_id, team].add(player)
        matches[player].add(match_id)
    source = min(matches, key=lambda player: (-len(matches[player]), player))
    hops, frontier = {}, {source}
    for distance in range(len(matches)):
        hops |= dict.fromkeys(frontier, distance)
        frontier = {
            p for r in rosters.values() if r & frontier for p in r
        } - hops.keys()
    df = create_small_dataframe(
        spark, appearances, "player_id bigint, match_id bigint, team_name string"
    )
    expected = [(player, source, hops.get(player)) for player in sorted(matches)]
    assert hops[1005] > 6
    assert sorted_rows(reach.teammate_distance(df)) == expected
