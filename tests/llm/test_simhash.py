"""Test SimHash against a reference implementation, and the block search against brute force."""

import random
from collections import Counter

import pytest

from matchmart.llm.simhash import (
    count_near_duplicates,
    find_near_duplicate_pairs,
    simhash,
)
from matchmart.sources.tables import create_small_dataframe
from tests.comparing import collect_rows, sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    documents,
    apply_random_edits,
    generate_text,
    create_docs_df,
    reference_words,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprints_match_reference_simhash(spark, capsys):
    rng = random.Random(4)
    texts = [generate_text(rng, n) for n in (2, 3, 50, 400, 20_000)] + EDGE_CASE_TEXTS
    counts = [Counter(word.lower() for word in reference_words(text)) for text in texts]
    vocabulary = create_small_dataframe(spark, zip(set().union(*counts)), "word string")
    hashes = dict(collect_rows(vocabulary.selectExpr("word", "xxhash64(word)")))

    def reference_simhash(word_counts):
        weights = {
            w: min(n, 3) * min(max(len(w.encode()) - 2, 1), 10)
            for w, n in word_counts.items()
        }
        bit_weights = (
            sum(n for w, n in weights.items() if hashes[w] >> bit & 1)
            for bit in range(64)
        )
        return to_signed_int64(
            sum(
                1 << bit
                for bit, n in enumerate(bit_weights)
                if 2 * n > sum(weights.values())
            )
        )

    docs = documents(spark, texts)
    fingerprints_df = simhash(docs.union(docs.where("doc_id = 2")))
    assert sorted_rows(fingerprints_df) == list(
        enumerate(map(reference_simhash, counts))
    )
    assert_native_plan(fingerprints_df, capsys)


def test_hamming_distance_is_small_for_edits_and_large_for_unrelated_texts(spark):
    rng = random.Random(5)
    original = generate_text(rng, 2000)
    texts = [
        original,
        original.upper(),
        apply_random_edits(rng, original, 3),
        generate_text(rng, 2000),
    ]
    first, *others = (bits for _, bits in sorted_rows(simhash(documents(spark, texts))))
    uppercase_dist, edited_dist, unrelated_dist = (
        distance(first, other) for other in others
    )
    assert uppercase_dist == 0 and edited_dist <= 3 and unrelated_dist >= 18


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("radius, blocks, tile_size", [(3, 6, 256), (4, 5, 16)])
def test_search_matches_brute_force(spark, radius, blocks, tile_size):
    rng = random.Random(6)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    fingerprints = [
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
        for centre in centres * 6 + centres[-1:] * 150
    ]
    df = create_docs_df(
        spark, [*enumerate(fingerprints), (len(fingerprints), None)], "fingerprint long"
    )
    neighbours = [
        [j for j, b in enumerate(fingerprints) if distance(a, b) <= radius]
        for a in fingerprints
    ]
    counts_df = count_near_duplicates(df, radius, blocks, tile_size)
    expected = [
        (i, len(matches) - 1, matches[0]) for i, matches in enumerate(neighbours)
    ]
    assert sorted_rows(counts_df, "doc_id", "n_near", "first_near_id") == [
        *expected,
        (len(fingerprints), None, None),
    ]
    pairs = {
        (a, fingerprints[j])
        for a, matches in zip(fingerprints, neighbours)
        for j in matches
        if fingerprints[j] != a
    }
    assert sorted_rows(
        find_near_duplicate_pairs(df, radius, blocks, tile_size)
    ) == sorted(pairs)


def test_handles_null_id_and_empty_input(spark):
    assert collect_rows(simhash(create_docs_df(spark, [(None, None)]))) == [(None, 0)]
    assert collect_rows(count_near_duplicates(simhash(documents(spark, [])))) == []
