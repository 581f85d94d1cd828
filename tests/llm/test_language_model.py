"""Test the HMM recursions against a sum over all paths, and scores against a unigram baseline."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchmart.llm import language_model
from matchmart.llm.hidden_markov import HiddenMarkovModel
from matchmart.llm.language_model import score_documents
from tests.comparing import assert_same_rows, collect_rows, sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_docs_df,
    reference_words,
)
from tests.llm.test_words import make_ragged

COUNT_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(0)
    transitions = rng.dirichlet(np.ones(3), 4)
    emissions = rng.dirichlet(np.ones(4), 3).T
    model = HiddenMarkovModel(transitions[0], transitions[1:], emissions)
    sequences = [[2], [0, 1, 3, 3, 2, 0], [1, 1], [3, 0, 2, 1], [0, 2]]
    likelihoods, counts = [], np.zeros((8, 3))
    for symbols in sequences:
        paths = []
        for states in product(range(3), repeat=len(symbols)):
            indices = [
                (1 + prev_state, state) for prev_state, state in pairwise((-1, *states))
            ]
            indices += [(4 + symbol, state) for symbol, state in zip(symbols, states)]
            paths.append(
                (
                    math.prod(
                        np.vstack((transitions, emissions))[idx] for idx in indices
                    ),
                    indices,
                )
            )
        likelihoods.append(sum(prob for prob, _ in paths))
        for prob, indices in paths:
            np.add.at(counts, tuple(zip(*indices)), prob / likelihoods[-1])
    assert model.log10_likelihoods(make_ragged(sequences)) == pytest.approx(
        np.log10(likelihoods)
    )
    assert model.expected_counts(make_ragged(sequences)) == pytest.approx(
        counts, rel=1e-4
    )


def generate_two_language_corpus():
    rng = random.Random(8)
    return [
        generate_text(rng, rng.randint(50, 400), rng.choice(("ab", "xyz")))
        for _ in range(200)
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_counts_are_exact_when_word_lookup_falls_back_to_join(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_MAX_WORD_SYMBOLS", 100)
    monkeypatch.setattr(language_model, "_MAX_WORDS_IN_TASKS", 1000)
    texts = generate_two_language_corpus() + EDGE_CASE_TEXTS * 2
    tokens = [[*reference_words(text), None] for text in texts]
    train_counts = Counter(
        token for n, doc in enumerate(tokens) if n % 4 for token in doc
    )
    smoothed_total = train_counts.total() + len(train_counts) + 1
    expected = [
        (
            n,
            n % 4 == 0,
            len(doc),
            sum(token in train_counts for token in doc),
            train_counts.total(),
        )
        + (
            sum(
                math.log10((train_counts[token] + 1) / smoothed_total) for token in doc
            ),
        )
        for n, doc in enumerate(tokens)
    ]
    scored_df = score_documents(
        documents(spark, texts), F.col("doc_id") % 4 > 0, passes=1
    )
    assert_same_rows(collect_rows(scored_df, *COUNT_COLUMNS), expected, tolerance=1e-8)
    assert all(-math.inf < score < 0 for (score,) in collect_rows(scored_df, "score"))


def test_hmm_beats_unigram_baseline_on_held_out_texts_and_penalizes_shuffled_words(
    spark,
):
    texts = generate_two_language_corpus()
    rng = random.Random(9)
    words = f"{generate_text(rng, 200, 'ab')} {generate_text(rng, 200, 'xyz')}".split()
    texts += [" ".join(words), " ".join(rng.sample(words, len(words)))]
    scored_df = score_documents(documents(spark, texts), F.col("doc_id") < 170).where(
        "held_out"
    )
    *monolingual, ordered, shuffled = sorted_rows(
        scored_df, "doc_id", "base_score", "score"
    )
    assert all(score > base_score for _, base_score, score in monolingual)
    assert ordered[1] == pytest.approx(shuffled[1])
    assert ordered[2] > shuffled[2] + 50


def test_text_probabilities_sum_to_at_most_one(spark):
    all_texts = [" ".join(words) for n in range(9) for words in product("ab", repeat=n)]
    rows = [(None, text) for text in ("a", "a b", "", "b") * 20_000] + list(
        enumerate(all_texts)
    )
    scored_df = score_documents(
        create_docs_df(spark, rows), F.col("doc_id").isNull(), states=3, passes=2
    )
    total_prob = scored_df.where("held_out").agg(F.sum(F.pow(10, "score"))).first()[0]
    assert 0.9 < total_prob <= 1


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_df = score_documents(
        documents(spark, ["a b"]), F.lit(None).cast("boolean")
    )
    assert collect_rows(untrained_df, *COUNT_COLUMNS) == [(0, True, 3, 0, 0, 0)]
    assert untrained_df.first().perplexity == pytest.approx(2049)
    assert collect_rows(score_documents(documents(spark, []))) == []
