"""Benchmark contamination detection using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is tiny for a short item in a long document. Following
LSH Ensemble (Zhu et al., 2016), items are therefore partitioned by size, and each partition is
compared with document windows of twice that size and 50% overlap. The containment threshold then
bounds the probability of a MinHash collision between an item and some window, which determines how
many hash functions the partition needs. Every candidate is verified against the full document.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from matchmart.llm.documents import select_texts, use_small_batches, text_or_empty
from matchmart.llm.ragged import (
    Ragged,
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
)
from matchmart.llm.words import Words, to_sorted_sets, folded, mix64, shingles
from matchmart.operators.aggregates import aggregate_by

_SEPARATORS = string.whitespace + string.punctuation
# Windows are built from base blocks of at most this many shingles.
_MAX_BASE_BLOCK_SIZE = 16
# Signature overhead per item, in characters of text, counted toward the item block size.
_SIGNATURE_LOAD = 1000
_MAX_BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match criteria and search parameters for leak detection.

    A document leaks an item if it contains at least a ``threshold`` fraction (inclusive) of the
    item's distinct ``width``-word shingles; a shorter item must occur in full. Case, Unicode form
    and punctuation are ignored. The false negative probability is below ``miss_rate``, even if the
    leak is scattered across the document. Items are indexed and sent to the executors in blocks of
    ``block_chars`` characters.
    """

    width: int = 5
    threshold: float = 0.5
    miss_rate: float = 1e-6
    block_chars: int = 20_000_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1 or not 0 < self.miss_rate < 1:
            raise ValueError(
                "The width must be positive, and the threshold and miss rate shares."
            )

    def n_hashes(self, item_size: int, window_size: int) -> int:
        """Return the number of hashes needed to detect items of at least ``item_size`` shingles.

        A hash function detects a leak if a leaked shingle is the minimum of both the item and that
        shingle's window. These events are mutually exclusive across shingles, so their
        probabilities sum regardless of position.
        """
        collision_prob = self.threshold * item_size / (item_size + window_size - 1)
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))


def find_leaks(docs: DataFrame, benchmark: DataFrame, **options: float) -> DataFrame:
    """Return each leak's ``doc_id``, ``item_id``, ``n_shared`` and exact ``containment``.

    ``benchmark`` has ``item_id`` and ``text`` columns, and ``options`` sets fields of
    :class:`LeakSearchConfig`. Null texts and texts without words match nothing, and an empty input
    yields no leaks. Duplicate rows produce duplicate leaks, and null ids are preserved. Each block
    of items costs one scan of the full documents, regardless of their length, with no shuffle.
    """
    use_small_batches(docs.sparkSession)
    schema = "doc_id long, item_id long, n_shared long, containment double"
    indexes = _build_indexes(benchmark, LeakSearchConfig(**options))
    scans = (select_texts(docs).mapInArrow(index.report, schema) for index in indexes)
    return reduce(DataFrame.union, scans)


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the ``contaminated`` flag, ``n_leaks`` and highest-containment leak per ``doc_id``."""
    return aggregate_by(
        leaks.unionByName(docs.select("doc_id"), allowMissingColumns=True),
        ["doc_id"],
        contaminated="count(containment) > 0",
        n_leaks="count(containment)",
        worst_item="min(struct(-containment, item_id)) FILTER (WHERE containment > 0).item_id",
        max_containment="coalesce(max(containment), 0)",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` detects a leak, leaving the columns unchanged.

    Each row is filtered on its own text, so there is no join or shuffle however many rows are
    dropped, and dropping a row with a duplicate or null id does not affect other rows.
    """
    use_small_batches(docs.sparkSession)
    for index in _build_indexes(benchmark, LeakSearchConfig(**options)):
        docs = docs.where(F.arrow_udf(index.are_clean, "boolean")(text_or_empty()))
    return docs


def _build_indexes(
    benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator["_ItemIndex"]:
    block, n_chars = [], 0
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    )
    for item in items.toLocalIterator():
        if n_chars >= config.block_chars:
            yield _ItemIndex(block, config)
            block, n_chars = [], 0
        block.append(item)
        n_chars += len(item.text) + _SIGNATURE_LOAD
    yield _ItemIndex(block, config)


def _words(texts: pa.Array) -> Ragged:
    return Words.of(folded(texts), _SEPARATORS).hashes()


def _hash_multipliers(n_hashes: int) -> np.ndarray:
    """Return one odd multiplier per hash function; each permutes the 32-bit values."""
    return mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1


@dataclass(frozen=True)
class _Partition:
    """MinHash buckets for one size partition: ``items`` by sorted (hash function, value) key."""

    n_hashes: int
    keys: np.ndarray
    items: Ragged
    occupied: np.ndarray

    @classmethod
    def of(cls, items: np.ndarray, sets: Ragged, n_hashes: int) -> "_Partition":
        values = sets.values.astype(np.uint32)
        starts = sets.offsets[:-1]
        minhashes = np.array(
            [
                np.minimum.reduceat(values * m, starts)
                for m in _hash_multipliers(n_hashes)
            ]
        )
        entries = (np.arange(n_hashes)[:, None] << 32 | minhashes).ravel()
        keys, counts = np.unique(entries, return_counts=True)
        items_by_key = np.tile(items.astype(np.int32), n_hashes)[np.argsort(entries)]
        occupied = np.zeros(1 << min(len(keys).bit_length() + 6, 22), bool)
        occupied[keys & (len(occupied) - 1)] = True
        return cls(
            n_hashes, keys, Ragged(items_by_key, lengths_to_offsets(counts)), occupied
        )

    def probe(
        self, signatures: np.ndarray, docs: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (document, bucket items) for each bucket that a document's windows hash to."""
        minhashes = signatures[:, : self.n_hashes]
        candidates = np.flatnonzero(
            self.occupied.take(minhashes & (len(self.occupied) - 1))
        )
        window_idx, hash_idx = np.divmod(candidates, self.n_hashes)
        keys = hash_idx << 32 | minhashes[window_idx, hash_idx]
        buckets = np.searchsorted(self.keys, keys)
        hit = self.keys.take(buckets, mode="clip") == keys
        for doc, bucket in set(
            zip(docs[window_idx[hit]].tolist(), buckets[hit].tolist())
        ):
            yield doc, self.items[bucket]


class _ItemIndex:
    """Index of one block of benchmark items, partitioned by shingle width and power-of-two size."""

    def __init__(self, items: list[Row], config: LeakSearchConfig):
        words = _words(pa.array([item.text for item in items], pa.string()))
        self._ids = pa.array([item.item_id for item in items], pa.int64())
        self._sets = to_sorted_sets(shingles(words, config.width))
        self._threshold = config.threshold
        self._partitions: dict[int, dict[int, _Partition]] = {}

        widths = np.minimum(words.lengths, config.width)
        bounds = 1 << np.ceil(np.log2(np.maximum(self._sets.lengths, 1))).astype(
            np.int64
        )
        for width, bound in set(
            zip(widths[widths > 0].tolist(), bounds[widths > 0].tolist())
        ):
            members = np.flatnonzero((widths == width) & (bounds == bound))
            sets = self._sets.take(members)
            n_hashes = config.n_hashes(sets.lengths.min(), 2 * bound)
            self._partitions.setdefault(width, {})[bound] = _Partition.of(
                members, sets, n_hashes
            )

    def report(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, items, n_shared, containment in self._leaks(batch["text"]):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(docs),
                        "item_id": self._ids.take(items),
                        "n_shared": n_shared,
                        "containment": containment,
                    }
                )

    def are_clean(self, texts: pa.Array) -> pa.Array:
        is_clean = np.ones(len(texts), bool)
        for docs, *_ in self._leaks(texts):
            is_clean[docs] = False
        return pa.array(is_clean)

    def _leaks(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield leaks in chunks: text indices, item indices, shared shingle counts, containment."""
        for rows in bounded_slices(Ragged.of_bytes(texts).offsets, _MAX_BATCH_BYTES):
            words = _words(texts[rows])
            for width, partitions in self._partitions.items():
                doc_shingles = shingles(words, width)
                leaks = [
                    self._verify(
                        rows.start + doc,
                        doc_shingles[doc],
                        np.unique(np.concatenate(items)),
                    )
                    for doc, items in _find_candidates(doc_shingles, partitions).items()
                ]
                if leaks:
                    yield tuple(map(np.concatenate, zip(*leaks)))

    def _verify(
        self, doc: int, doc_shingles: np.ndarray, items: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        sets = self._sets.take(items)
        n_shared = sets.where(np.isin(sets.values, doc_shingles)).lengths
        containment = n_shared / sets.lengths
        is_leak = containment >= self._threshold
        return (
            np.full(is_leak.sum(), doc),
            items[is_leak],
            n_shared[is_leak],
            containment[is_leak],
        )


def _find_candidates(
    doc_shingles: Ragged, partitions: dict[int, _Partition]
) -> dict[int, list[np.ndarray]]:
    """Map each document to the items that have a MinHash collision with one of its windows.

    A window spans two adjacent blocks, and every second window becomes a block of the next size,
    so each shingle is hashed only once across all partitions.
    """
    size = min(*partitions, _MAX_BASE_BLOCK_SIZE)
    n_blocks = -(-doc_shingles.lengths // size)
    docs = np.repeat(np.arange(len(doc_shingles)), n_blocks)
    block_idx = concat_ranges(0, n_blocks)
    positions = doc_shingles.offsets[docs] + block_idx * size + np.arange(size)[:, None]
    blocks = doc_shingles.values[
        np.minimum(positions, doc_shingles.offsets[docs + 1] - 1)
    ].astype(np.uint32)
    multipliers = _hash_multipliers(
        max(partition.n_hashes for partition in partitions.values())
    )
    signatures = np.array([(blocks * m).min(axis=0) for m in multipliers]).T.copy()

    candidates: dict[int, list[np.ndarray]] = {}
    while size <= max(partitions):
        next_block = np.arange(len(docs)) + (np.diff(docs, append=-1) == 0)
        windows = np.minimum(signatures, signatures[next_block])
        if size in partitions:
            for doc, items in partitions[size].probe(windows, docs):
                candidates.setdefault(doc, []).append(items)
        even = block_idx % 2 == 0
        signatures = windows[even]
        docs = docs[even]
        block_idx = block_idx[even] // 2
        size = 2 * size
    return candidates
