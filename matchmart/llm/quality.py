"""A k-nearest-neighbours document quality classifier using latent semantic analysis (LSA)."""

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.documents import select_texts, use_small_batches, text_or_empty
from matchmart.llm.quality_terms import term_vectors
from matchmart.llm.ragged import Ragged, bounded_slices, lengths_to_offsets
from matchmart.operators.aggregates import aggregate_by
from matchmart.sources.scratch import materialize

MIN_SCORE = 0.3

# Maximum bytes per block of texts, and the minimum size counted per text (caps rows per block).
_BLOCK_BYTES, _LEAST_TEXT_BYTES = 1 << 20, 1 << 12
# Similarities within this tolerance are ties, so rounding error never affects neighbour selection.
_TIE_TOLERANCE = 1e-9
# Exponent applied to the cosine similarity, so a few close examples outweigh many distant ones.
_SHARPNESS = 4
# Weight of the prior (the mean label), which determines the score when no example is similar.
_PRIOR_VOTE = 0.001


@dataclass(frozen=True)
class QualityModel:
    """An LSA projection and the L2-normalized embeddings of the labelled examples."""

    mean: np.ndarray
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, terms: np.ndarray) -> np.ndarray:
        """Return the similarity-weighted mean label of each row's nearest neighbours, including ties."""
        if not len(self.labels):
            return np.full(len(terms), 0.5)
        cosines = _normalize_rows((terms - self.mean) @ self.basis) @ self.examples.T
        kth = max(len(self.labels) - self.neighbours, 0)
        cutoffs = np.maximum(
            np.partition(cosines, kth, axis=1)[:, kth] - _TIE_TOLERANCE, _TIE_TOLERANCE
        )
        rows, neighbour_idx = np.divmod(
            np.flatnonzero(cosines >= cutoffs[:, None]), len(self.labels)
        )
        weights = cosines[rows, neighbour_idx] ** _SHARPNESS
        label_sums = np.bincount(rows, weights * self.labels[neighbour_idx], len(terms))
        weight_sums = np.bincount(rows, weights, len(terms))
        return (
            (label_sums + _PRIOR_VOTE * self.labels.mean())
            / (weight_sums + _PRIOR_VOTE)
        ).round(9)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 48,
    neighbours: int = 9,
) -> QualityModel:
    """Fit a model on the documents listed in ``labels`` (``doc_id``, ``quality`` 0 or 1).

    To bound the model size, at most ``max_examples`` documents are sampled by a hash of the id.
    The latent space is spanned by the leading singular vectors of their centred term matrix. Null
    labels and ids are ignored, and labels are averaged across duplicate ids or identical texts.
    """
    mean_labels = aggregate_by(
        labels.dropna(subset=["doc_id", "quality"]), ["doc_id"], label="avg(quality)"
    )
    sampled = materialize(
        mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )

    @F.arrow_udf("binary")
    def vectorize(batch: pa.Array) -> pa.Array:
        blocks = (
            term_vectors(block).astype(np.float16) for block in _split_batch(batch)
        )
        return pa.array(
            [row.tobytes() for block in blocks for row in block], pa.binary()
        )

    vectors = (
        select_texts(docs)
        .join(F.broadcast(sampled), "doc_id")
        .withColumn("v", vectorize("text"))
    )
    training = aggregate_by(vectors, ["doc_id", "label"], terms="min(v)")
    fitted = training.groupBy().applyInArrow(
        lambda rows: _fit_embedding(rows, dimensions), "part binary"
    )
    arrays = [np.load(io.BytesIO(payload)) for (payload,) in fitted.collect()]
    return QualityModel(*(arrays or [np.zeros(0)] * 4), neighbours)


def _fit_embedding(sample: pa.Table, dimensions: int) -> pa.Table:
    """Fit on the bounded sample and return the serialized mean, basis, examples and labels."""
    sample = sample.group_by("terms").aggregate([("label", "mean")]).sort_by("terms")
    terms = Ragged.of_bytes(sample["terms"].combine_chunks(), np.float16).values
    terms = terms.reshape(len(sample), -1).astype(np.float32)
    mean = terms.mean(axis=0)
    terms -= mean
    eigenvalues, eigenvectors = np.linalg.eigh((terms.T @ terms).astype(np.float64))
    basis = eigenvectors[:, eigenvalues > 1e-4][:, -dimensions:].astype(np.float32)
    examples = _normalize_rows((terms @ basis).astype(np.float64))
    payloads = []
    for array in (mean, basis, examples, sample["label_mean"].to_numpy()):
        np.save(buffer := io.BytesIO(), array)
        payloads.append(buffer.getvalue())
    return pa.table({"part": payloads})


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1, computed from each document's full text in a single scan.

    The score depends only on the text, so duplicate rows get the same score. Null text is scored
    as an empty string, using its nearest neighbours. A model with no examples scores 0.5. Empty
    input produces empty output, and an existing ``score`` column is overwritten.
    """
    return docs.withColumn("score", _score(docs, model))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the documents that score at least ``min_score``, with the schema unchanged."""
    return docs.where(_score(docs, model) >= min_score)


def _score(docs: DataFrame, model: QualityModel) -> Column:
    use_small_batches(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def score_batch(batch: pa.Array) -> pa.Array:
        local_model = QualityModel(**broadcast_model.value)
        scores = [
            local_model.score(term_vectors(block)) for block in _split_batch(batch)
        ]
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    return score_batch(text_or_empty())


def _split_batch(batch: pa.Array) -> list[pa.Array]:
    sizes = np.maximum(Ragged.of_bytes(batch).lengths, _LEAST_TEXT_BYTES)
    return [
        batch[rows] for rows in bounded_slices(lengths_to_offsets(sizes), _BLOCK_BYTES)
    ]


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
