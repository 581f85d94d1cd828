"""Test team alias detection and resolution. All names in this file are synthetic."""

import unicodedata
from datetime import date
from itertools import combinations

from matchmart.quality import aliases, queries
from matchmart.sources.tables import create_small_dataframe
from tests import made_up
from tests.comparing import fetch_reference_rows, collect_rows, sorted_rows
from tests.test_operators import is_one_edit


def test_name_variants_match_brute_force_comparison(spark, sample_dir):
    names = [name for _, name in fetch_reference_rows(sample_dir, "dim_team")]
    names += ["Ants", "ANTS", "\uff21nts", "ants\t", "\xa0Ants", "Ant", "Atns", "Dögs"]
    names += [
        "Do\u0308gs",
        "Dogs",
        "\t",
        "\xa0",
        "a",
        "\ufb01ve",
        "five",
        "\u0130z",
        "iz",
    ]
    normalized = {
        name: unicodedata.normalize("NFKC", name).lower().strip(" \t") for name in names
    }
    expected = [
        (a, b, int(normalized[a] != normalized[b]))
        for a, b in combinations(sorted(names), 2)
        if normalized[a] == normalized[b] or is_one_edit(normalized[a], normalized[b])
    ]
    actual = aliases.find_name_variants(
        create_small_dataframe(spark, zip(names), "team_name string")
    )
    assert sorted_rows(actual) == expected


def resolve_fixtures(spark, folder, matches, **feeds):
    """Resolve aliases for (match_id, date, team, opponent, first of five player IDs) tuples."""
    picks, players = [], []
    for match_id, day, team, opponent, first_player_id in matches:
        picks.append(
            {"match_id": str(match_id), "date": day, "team_1": team, "team_2": opponent}
        )
        base_row = {"match_id": str(match_id), "team": team, "opponent": opponent}
        players += [
            {**base_row, "player_id": str(first_player_id + i)} for i in range(5)
        ]
    feed_dir = made_up.write_feeds(folder, picks=picks, players=players, **feeds)
    resolved_df = queries.merge_team_aliases(spark, feed_dir)
    return sorted_rows(resolved_df, "team_name", "canonical_name", "evidence")


def test_alias_merging_requires_evidence(spark, tmp_path):
    matches = [
        (1, "2020-01-01", "Ants", "Bees", 10),
        (2, "2020-01-02", "Ants", "Bees", 10),
        (3, "2020-01-03", "ANTS", "Bees", 10),
        (4, "2020-01-04", "Anps", "Bees", 10),
        (5, "2020-02-01", "Old Owls", "Bees", 20),
        (6, "2020-03-01", "Night Birds", "Bees", 20),
        (7, "2020-03-02", "Night Birds", "Bees", 20),
        (8, "2020-03-03", "Team A", "Team B", 30),
        (9, "2020-03-04", "Team B", "Bees", 34),
        (10, "2020-03-05", "Beet", "Ants", 50),
        (11, "2022-01-01", "Years Later", "Bees", 50),
    ]
    late_results = [{"match_id": "2", "team_1": "Bees Reborn", "team_2": "Ants"}]
    actual = resolve_fixtures(spark, tmp_path, matches, results_late=late_results)
    assert len(actual) == 11
    assert [row for row in actual if row[2] != "canonical"] == [
        ("ANTS", "Ants", "same_form"),
        ("Anps", "Ants", "same_player"),
        ("Bees Reborn", "Bees", "same_match"),
        ("Old Owls", "Night Birds", "rebrand"),
    ]


def test_mislabelled_row_or_shared_player_does_not_merge_distinct_teams(
    spark, tmp_path
):
    first_player_ids = {"Ants": 10, "Ants Academy": 20, "Owls A": 30, "Owls B": 34}
    matches = [
        (100 * first_player_id + day, f"2020-01-{day}", team, "Bees", first_player_id)
        for team, first_player_id in first_player_ids.items()
        for day in range(1, 21)
    ]
    matches.append((1, "2020-01-09", "Ants Junior", "Bees", 50))
    mislabelled = made_up.make_rows(
        "match_id team_1 team_2",
        ("1001", "Ants Academy", "Bees"),
        ("1", "Ants", "Bees"),
    )
    actual = resolve_fixtures(spark, tmp_path, matches, results=mislabelled)
    assert [evidence for _, _, evidence in actual] == ["canonical"] * 6


def test_transitive_links_do_not_merge_opponents(spark, tmp_path):
    matches = [
        (1, "2020-01-01", "Moths", "Wasps", 10),
        (2, "2020-01-02", "Moths", "Bees", 10),
        (3, "2020-01-03", "Moths", "Bees", 10),
        (4, "2020-02-01", "Owls", "Bees", 10),
        (5, "2020-02-02", "Owls", "Bees", 20),
        (6, "2020-03-01", "Wasps", "Bees", 20),
    ]
    canonical = {
        name: team for name, team, _ in resolve_fixtures(spark, tmp_path, matches)
    }
    assert canonical == {
        "Moths": "Moths",
        "Owls": "Moths",
        "Wasps": "Wasps",
        "Bees": "Bees",
    }


def test_team_lineage_tracks_lineup_majority_across_two_rebrands(spark, tmp_path):
    lineups = [
        ("Ants", (1, 2, 3, 4, 5)),
        ("Ants", (1, 2, 3, 4, 5)),
        ("Moths", (1, 2, 3, 4, 6)),
        ("Wasps", (2, 4, 6, 7, 8)),
        ("Wasps Again", (7, 8, 9, 10, 11)),
    ]
    sheets = made_up.make_rows(
        "match_id played_on team opponent player_id",
        *(
            (month, date(2022, month, 1), team, "Bees", player)
            for month, (team, players) in enumerate(lineups, start=1)
            for player in (*players, None)
        ),
    )
    actual = queries.team_lineages(
        spark, made_up.write_feeds(tmp_path, team_sheets=sheets)
    )
    renamed_df = actual.where("team_name <> canonical_name").select(
        "team_name", "canonical_name"
    )
    assert sorted_rows(renamed_df) == [("Moths", "Ants"), ("Wasps", "Ants")]


def test_merges_rare_names_but_not_opponents(spark, sample_dir):
    actual = collect_rows(queries.merge_team_aliases(spark, sample_dir))
    canonical = {row[0]: row[1] for row in actual}
    assert all(canonical[name] == name for name in canonical.values())
    opponent_pairs = fetch_reference_rows(sample_dir, "head_to_head")
    assert all(canonical[row[0]] != canonical[row[1]] for row in opponent_pairs)
    rare_names = [row for row in actual if row[3] <= 2]
    assert sum(row[0] != row[1] for row in rare_names) >= 0.9 * len(rare_names) > 0
