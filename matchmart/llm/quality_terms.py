"""Feature extraction for the quality classifier: six feature groups in one dense vector."""

import string

import numpy as np
import pyarrow as pa

from matchmart.llm.ragged import Ragged
from matchmart.llm.words import Words, shingles

_WORD_BUCKETS = 512
_MAX_SHAPE_LENGTH = 15
_REPEAT_BINS = 8
_LENGTH_BINS = 10

_BYTE_CLASSES = (string.ascii_uppercase, string.digits, ".,", string.punctuation)
# Bytes outside these classes are treated as lowercase letters (class 0).
_BYTE_TO_CLASS = np.array(
    [
        next((n for n, chars in enumerate(_BYTE_CLASSES, 1) if chr(byte) in chars), 0)
        for byte in range(256)
    ]
)


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text, computed without truncation.

    The feature groups are hashed words, word shapes, word-final bytes, consecutive duplicate
    words, trigram repetition and text length. Each group holds the square roots of its relative
    frequencies, so all groups have equal weight and no frequent term dominates. For a text with
    no words, only the length feature is nonzero.
    """
    words = Words.of(texts)
    hashes, starts = words.hashes(), words.starts
    first_bytes = words.raw[starts.values]
    last_bytes = words.raw[starts.values + words.lengths - 1]
    n_classes = len(_BYTE_CLASSES) + 1
    n_sizes = _MAX_SHAPE_LENGTH // 3 + 1
    size_bins = np.minimum(words.lengths, _MAX_SHAPE_LENGTH) // 3
    shapes = (
        _BYTE_TO_CLASS[first_bytes] * n_classes + _BYTE_TO_CLASS[last_bytes]
    ) * n_sizes + size_bins
    repeats_previous = np.append(
        np.diff(hashes.values, prepend=np.uint64(0)) == 0, False
    )
    repeats_previous[hashes.offsets] = False
    counts = (
        _count_terms(
            hashes.holding(hashes.values.view(np.int64) % _WORD_BUCKETS), _WORD_BUCKETS
        ),
        _count_terms(starts.holding(shapes), n_classes**2 * n_sizes),
        _count_terms(starts.holding(np.minimum(last_bytes, 127)), 128),
        _count_terms(starts.holding(repeats_previous[:-1]), 2),
        _count_terms(_bin_repeat_counts(shingles(hashes, 3)), _REPEAT_BINS),
        _bin_lengths(hashes.lengths),
    )
    return np.sqrt(
        np.hstack([n / np.maximum(n.sum(axis=1, keepdims=True), 1) for n in counts])
    )


def _count_terms(terms: Ragged, n_terms: int) -> np.ndarray:
    flat_indices = terms.row_numbers() * n_terms + terms.values
    return np.bincount(flat_indices, minlength=len(terms) * n_terms).reshape(
        len(terms), n_terms
    )


def _bin_repeat_counts(ngrams: Ragged) -> Ragged:
    """Bin each n-gram by its frequency within its text, on a log2 scale: 1, 2-3, 4-7 and so on."""
    row_ngram_keys = ngrams.row_numbers() << 40 | (ngrams.values >> 24).view(np.int64)
    _, counts = np.unique(row_ngram_keys, return_counts=True)
    bins = np.minimum(np.log2(counts), _REPEAT_BINS - 1).astype(np.int64)
    return ngrams.holding(np.repeat(bins, counts))


def _bin_lengths(n_words: np.ndarray) -> np.ndarray:
    """Soft-bin each word count by interpolating between the two nearest log2 bins."""
    log_lengths = np.minimum(np.log2(n_words + 1), _LENGTH_BINS - 1)
    return np.maximum(1 - np.abs(log_lengths[:, None] - np.arange(_LENGTH_BINS)), 0)
