"""T-occurrence search: find the records that appear in at least T of a query's inverted lists.

Implements MergeSkip and DivideSkip from Li, Lu and Lu, "Efficient merging and filtering algorithms
for approximate string searches" (2008).
"""

import math
from bisect import bisect_left
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np

from matchmart.llm.ragged import Ragged, lengths_to_offsets

# The paper's estimate of the cost of one probe relative to the merge.
_PROBE_COST = 0.0085


def merge_skip(lists: Ragged, threshold: int) -> dict[int, int]:
    """Return occurrence counts for the records in at least ``threshold`` of the sorted lists."""
    records = lists.values.tolist()
    heap = [
        (records[pos], pos, end)
        for pos, end in pairwise(lists.offsets.tolist())
        if pos < end
    ]
    heapify(heap)
    counts = {}
    while len(heap) >= threshold:
        min_record, popped = heap[0][0], []
        while heap and heap[0][0] == min_record:
            popped.append(heappop(heap))
        if len(popped) >= threshold:
            counts[min_record] = len(popped)
            target = min_record + 1
        else:
            # A record smaller than the head of the threshold-th list cannot reach the threshold.
            popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        for _, pos, end in popped:
            pos = bisect_left(records, target, pos, end)
            if pos < end:
                heappush(heap, (records[pos], pos, end))
    return counts


class InvertedIndex:
    """Maps each token to the sorted indices of the sets that contain it."""

    def __init__(self, sets: Ragged):
        _, tokens, self._lengths = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        self._tokens = sets.holding(tokens)
        self._postings = np.sort(tokens * len(sets) + sets.row_numbers())
        self._lists = Ragged(
            self._postings % len(sets), lengths_to_offsets(self._lengths)
        )

    def sharing(self, query: int) -> np.ndarray:
        """Return the sets that share a token with set ``query``, once per shared token."""
        return self._lists.take(self._tokens[query]).values

    def divide_skip(
        self, query: int, threshold: int, candidate_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidates sharing at least ``threshold`` tokens with ``query``, with overlaps.

        The longest lists are excluded from the merge, and the threshold is reduced by their count.
        Only the records found by the merge are then looked up in the long lists, by binary search.
        """
        tokens = self._tokens[query]
        tokens = tokens[np.argsort(-self._lengths[tokens], kind="stable")]
        max_length = self._lengths[tokens].max(initial=1)
        n_long = min(
            int(threshold / (_PROBE_COST * math.log2(max_length) + 1)), threshold - 1
        )

        short_lists = self._lists.take(tokens[n_long:])
        counts = merge_skip(
            short_lists.where(candidate_mask[short_lists.values]), threshold - n_long
        )
        candidates = np.fromiter(counts, np.int64)
        probes = tokens[:n_long, None] * len(self._tokens) + candidates
        probe_results = self._postings.take(
            np.searchsorted(self._postings, probes), mode="clip"
        )
        overlaps = np.fromiter(counts.values(), np.int64) + (
            probe_results == probes
        ).sum(axis=0)
        return candidates[overlaps >= threshold], overlaps[overlaps >= threshold]
