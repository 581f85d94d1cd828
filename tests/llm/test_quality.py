"""Test the quality classifier on held-out texts and against a reference weighted k-NN."""

import random

import numpy as np
import pyarrow as pa
import pytest

from matchmart.llm import queries
from matchmart.llm.quality import fit_quality_model, filter_by_quality, score_quality
from matchmart.llm.quality_terms import term_vectors
from tests.comparing import collect_rows, sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, create_docs_df

# Synthetic corruptions that turn prose into low-quality text.
TEXT_CORRUPTIONS = (
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(words[:4] * 20),
)


def labelled_texts(n_texts):
    rng = random.Random(7)
    texts = [generate_text(rng, rng.randint(20, 300)) for _ in range(n_texts)]
    return [
        (t, 1) if n % 3 else (rng.choice(TEXT_CORRUPTIONS)(t.split()), 0)
        for n, t in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*labelled_texts(200))
    labels_df = create_docs_df(spark, enumerate(labels), "quality int")
    return fit_quality_model(documents(spark, texts), labels_df, max_examples=150)


def test_filter_drops_only_low_quality_held_out_texts(spark, model):
    texts, labels = zip(*labelled_texts(400)[200:])
    docs = documents(spark, texts)
    assert len(model.labels) == 150
    assert sorted_rows(filter_by_quality(docs, model)) == [
        r for r in sorted_rows(docs) if labels[r[0]]
    ]


def test_scores_match_reference_knn_and_depend_only_on_text(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{text[:99]} a | b" for text, _ in labelled_texts(30)),
    ] * 2
    scores = sorted_rows(
        score_quality(documents(spark, texts), model), "doc_id", "score"
    )
    for text, (doc_id, score) in zip(texts, scores, strict=True):
        latent = (term_vectors(pa.array([text or ""]))[0] - model.mean) @ model.basis
        cosines = [
            example @ latent / np.linalg.norm(latent) for example in model.examples
        ]
        votes = [
            (max(c, 0) ** 4, label)
            for c, label in sorted(zip(cosines, model.labels))[-9:]
        ]
        weights, labels = zip(*votes, (0.001, model.labels.mean()))
        assert score == pytest.approx(np.average(labels, weights=weights), abs=1e-8)
        assert score == scores[doc_id % (len(texts) // 2)][1]


def test_handles_duplicate_and_null_labels_and_tied_neighbours(spark):
    docs = create_docs_df(
        spark, [(1, "a b"), (1, "a b"), (2, "a b"), (3, "C! D!"), (4, "e"), (None, "f")]
    )
    label_rows = [(1, 1), (2, 0), (2, 1), (3, 0), (4, None), (None, 1), (99, 1)]
    model = fit_quality_model(
        docs, create_docs_df(spark, label_rows, "quality int"), neighbours=1
    )
    assert sorted(model.labels) == [0, 0.75]
    tied_model = type(model)(
        np.zeros(2), np.eye(2), np.eye(2), np.array([0.0, 1.0]), neighbours=1
    )
    assert tied_model.score(np.ones((1, 2))) == 0.5


def test_untrained_model_keeps_all_rows_and_empty_input_returns_no_rows(spark, model):
    docs = documents(spark, ["a", None])
    untrained_model = fit_quality_model(docs, create_docs_df(spark, [], "quality int"))
    assert collect_rows(
        score_quality(filter_by_quality(docs, untrained_model), untrained_model),
        "score",
    ) == [(0.5,), (0.5,)]
    assert collect_rows(score_quality(documents(spark, []), model)) == []


def test_per_class_accuracy_on_held_out_sample(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    labels_df = spark.read.parquet(f"{dataset_dir}/labels.parquet")
    predictions_df = (
        queries.quality_scores(spark, dataset_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    by_class = predictions_df.selectExpr(
        "quality", "int(predicted = quality) AS hit"
    ).groupBy("quality")
    assert all(accuracy > 0.95 for _, accuracy in collect_rows(by_class.avg("hit")))
