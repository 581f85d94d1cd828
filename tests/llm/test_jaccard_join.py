"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import pytest

from matchmart.duckdb_sql import statement
from matchmart.llm import queries
from matchmart.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tests.comparing import (
    Answer,
    assert_same_as_sql,
    connect_duckdb,
    collect_rows,
    sorted_rows,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    shingle_set,
    create_docs_df,
    reference_words,
)


def compare_all_pairs(texts, width, percent):
    shingle_sets = [shingle_set(reference_words(text), width) for text in texts]
    components, degrees = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= percent * (len(left) + len(right) - n_shared):
            degrees[i] += 1
            degrees[j] += 1
            low, high = sorted((components[i], components[j]))
            components = [
                low if component == high else component for component in components
            ]
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), components, degrees)
    )


def generate_near_duplicate_texts():
    """Generate near-threshold variants, duplicates, chained edits, shared prefixes, and edge cases."""
    rng = random.Random(1)
    original = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 20_000)
    texts = [apply_random_edits(rng, original, rng.randint(0, 5)) for _ in range(150)]
    texts += [generate_text(rng, 200)]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    texts += [f"{passage} {generate_text(rng, rng.randint(0, 25))}" for _ in range(80)]
    texts += [generate_text(rng, rng.randint(1, 12), "ab") for _ in range(60)]
    texts += (
        [generate_text(rng, 100) for _ in range(30)]
        + [long_text, apply_random_edits(rng, long_text, 200)]
        + EDGE_CASE_TEXTS * 2
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "width, percent, tile", [(4, 85, 1 << 19), (5, 80, 30_000), (1, 50, 9000)]
)
def test_join_matches_brute_force(spark, width, percent, tile):
    texts = generate_near_duplicate_texts()
    clusters_df = cluster_near_duplicates(documents(spark, texts), width, percent, tile)
    assert sorted_rows(clusters_df) == compare_all_pairs(texts, width, percent)


def test_sample_clusters_match_reference_sql(spark, sample_dir):
    actual = Answer.of(queries.near_duplicate_groups(spark, sample_dir))
    connection = connect_duckdb(sample_dir, ["documents"])
    assert_same_as_sql(actual, connection, statement("near_duplicate_groups"))


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(20)]
    texts = [" ".join(words), " ".join(words[:17]), " ".join(words[4:])]
    clusters_df = cluster_near_duplicates(documents(spark, texts), width=1, percent=85)
    assert sorted_rows(clusters_df) == [(0, 20, 0, 1), (1, 17, 0, 1), (2, 16, 2, 0)]


def test_rows_with_duplicate_or_null_ids_are_separate_documents(spark):
    text_a, text_b, text_c = (
        generate_text(random.Random(seed), 104) for seed in range(3)
    )
    docs = create_docs_df(
        spark, [(5, text_a), (5, text_a), (5, text_b), (3, text_a), (None, text_c)]
    )
    assert sorted_rows(cluster_near_duplicates(docs)) == [
        (3, 100, 3, 2),
        (5, 100, 3, 2),
        (5, 100, 3, 2),
        (5, 100, 5, 0),
        (None, 100, None, 0),
    ]


def test_deduplication_keeps_first_row_per_cluster_and_all_columns(spark, monkeypatch):
    monkeypatch.setattr("matchmart.llm.documents.MAX_BROADCAST_IDS", 0)
    docs = documents(spark, [None, "a b", "", "A  b", "c"])
    deduped_df = drop_near_duplicates(docs.union(docs.where("doc_id IN (1, 3)")))
    assert sorted_rows(deduped_df) == [row for row in sorted_rows(docs) if row[0] != 3]


def test_deduplication_keeps_one_row_per_cluster_with_duplicate_ids(spark):
    text_a, text_b, text_c, text_d, text_e = (
        generate_text(random.Random(seed), 104) for seed in range(5)
    )
    canonical_rows = [(3, text_a), (5, text_b), (None, text_c), (None, text_d)]
    duplicate_rows = [(5, text_a), (None, text_a), (6, text_b), (None, text_d)]
    tied_rows = [(7, text_e), (7, f"{text_e} more")]
    actual = collect_rows(
        drop_near_duplicates(
            create_docs_df(spark, duplicate_rows + tied_rows + canonical_rows)
        ),
        "doc_id",
        "text",
    )
    assert len(actual) == len(canonical_rows) + 1
    assert set(canonical_rows) < set(actual) < {*canonical_rows, *tied_rows}


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(cluster_near_duplicates(documents(spark, []))) == []
