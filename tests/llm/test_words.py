"""Test the NumPy kernels against pure Python reference implementations, without Spark."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from matchmart.llm import stream_vbyte
from matchmart.llm.divide_skip import InvertedIndex, merge_skip
from matchmart.llm.ragged import Ragged, bounded_batches, lengths_to_offsets
from matchmart.llm.words import Words, to_sorted_sets, shingles
from tests.llm.corpora import EDGE_CASE_TEXTS, shingle_set, reference_words

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
TEXT_FRAGMENTS = ["a", "A", "é", "É", "\0", " ", "\n", "\xa0", "b" * 7, "b" * 60]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=6
)
SETS = st.lists(st.sets(st.integers(0, 15)).map(sorted), min_size=1, max_size=12)


def make_ragged(rows, dtype=np.int64):
    values = np.array([value for row in rows for value in row], dtype)
    return Ragged(values, lengths_to_offsets([len(row) for row in rows]))


@deterministic_settings
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    texts += EDGE_CASE_TEXTS[1:-1]
    hashes = Words.of(pa.array(["skipped", *texts])[1:]).hashes()
    assert hashes.lengths.tolist() == [len(reference_words(text)) for text in texts]
    words = [word for text in texts for word in reference_words(text)]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


@deterministic_settings
@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_overlaps_match_reference(texts, width):
    actual = to_sorted_sets(
        shingles(Words.of(pa.array(texts, pa.string())).hashes(), width)
    )
    expected = [shingle_set(reference_words(text), width) for text in texts]
    overlaps = [np.isin(left, right).sum() for left in actual for right in actual]
    assert overlaps == [len(left & right) for left in expected for right in expected]


def test_batches_split_by_byte_size_without_dropping_rows():
    batch = pa.record_batch({"text": ["ab", "", "cd", "too long", "e"]})
    parts = [
        part["text"].to_pylist()
        for part in bounded_batches([batch, batch[:0]], "text", 4)
    ]
    assert parts == [["ab", "", "cd"], ["too long"], ["e"]]


@deterministic_settings
@given(SETS, st.integers(1, 6))
def test_merge_skip_matches_brute_force_count(posting_lists, threshold):
    counts = Counter(record_id for postings in posting_lists for record_id in postings)
    expected = {record_id: n for record_id, n in counts.items() if n >= threshold}
    assert merge_skip(make_ragged(posting_lists), threshold) == expected


@deterministic_settings
@given(SETS, st.integers(1, 8))
def test_divide_skip_matches_set_intersection(sets, threshold):
    candidate_mask = np.arange(len(sets)) != 1
    actual = InvertedIndex(make_ragged(sets)).divide_skip(0, threshold, candidate_mask)
    overlaps = [
        (n, len(set(other) & set(sets[0]))) for n, other in enumerate(sets) if n != 1
    ]
    assert list(zip(*actual)) == [pair for pair in overlaps if pair[1] >= threshold]


def test_stream_vbyte_layout():
    control, data = stream_vbyte.encode(
        make_ragged([[1, 0x0302, 0x060504, 0x0A090807, 255]])
    )
    assert control.values.tolist() == [0b11_10_01_00, 0]
    assert data.values.tolist() == [*range(1, 11), 255, 0, 0, 0]


@deterministic_settings
@given(
    st.lists(st.lists(st.integers(0, 32).map(lambda bits: (1 << bits) - 1), max_size=9))
)
def test_stream_vbyte_round_trip(rows):
    values = make_ragged(rows)
    control, data = stream_vbyte.encode(values)
    decoded = stream_vbyte.decode(control.values, data.values, values.lengths)
    assert [row.tolist() for row in decoded] == rows
