"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Filter out singletons: documents that provably have too many unique shingles to match.
2. Deduplicate identical shingle sets.
3. Bucket each set by its rarest shingles, so that any two similar sets share a bucket (``cell``).
4. Within each bucket, use DivideSkip to find the pairs of sets that reach the required overlap.
5. Merge the buckets' local clusters into connected components.

Pairs are never materialized: a bucket emits only each set's link count and local cluster.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.llm.divide_skip import InvertedIndex
from matchmart.llm.documents import (
    broadcast_if_small,
    anti_join_documents,
    semi_join_documents,
    text_hash,
    select_texts,
    use_small_batches,
)
from matchmart.llm.ragged import Ragged, bounded_batches, lengths_to_offsets
from matchmart.llm.words import Words, to_sorted_sets, shingles
from matchmart.operators.aggregates import count_by, aggregate_by
from matchmart.operators.graphs import connected_components
from matchmart.operators.joins import lookup_optional, lookup_required
from matchmart.operators.reshape import derive_columns
from matchmart.sources.scratch import materialize

TILE_SHINGLES = 1 << 19

# The prefilter samples this multiple of the maximum fraction of unique shingles in a linked set.
_PREFILTER_MARGIN = 1.6
# Each set counts as at least this many shingles, which bounds the number of sets per tile.
_MIN_LOAD = 512
# An inverted list is replaced by its complement only if it is longer than this.
_DENSE_GROUP_SIZE = 32
# Placeholder for a null id; sorts after all other ids.
_NULL_ID_SENTINEL = 2**63 - 1


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    A document's set contains its distinct ``width``-word shingles, with ASCII letters lowercased; a
    shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at
    least ``percent`` percent (inclusive). ``component_id`` is the minimum id in the connected
    component, and ``n_links`` counts directly linked documents, including exact duplicates.

    A null text or a text without words has an empty set and no links. Every input row produces one
    output row, even if its id is null or duplicated; empty input gives empty output. A task holds
    two tiles of about ``tile_shingles`` shingles, and longer texts are still compared in full.
    """
    compared, singletons = _run_similarity_join(docs, width, percent, tile_shingles)
    clustered = compared.selectExpr(
        "doc_id",
        "n_shingles",
        f"coalesce(nullif(root_id, {_NULL_ID_SENTINEL}), doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )
    return clustered.union(singletons.selectExpr("doc_id", "n_shingles", "doc_id", "0"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep only the row with the minimum id in each :func:`cluster_near_duplicates` component.

    All columns are unchanged. Null ids sort last, and ties are broken by text hash. Rows that share
    an id are each evaluated on their own text. Texts without words belong to no component and are
    retained, but rows with the same id and text are deduplicated.
    """
    compared, _ = _run_similarity_join(docs, width, percent, TILE_SHINGLES)
    row_counts = count_by(compared, ["doc_id", "text_hash", "root_set", "n_links"])
    duplicates = materialize(row_counts.where("n_links > 0 OR n_rows > 1"))
    sort_key = f"struct(coalesce(doc_id, {_NULL_ID_SENTINEL}), text_hash)"
    min_keys = aggregate_by(duplicates, ["root_set"], first_place=f"min({sort_key})")
    flagged = derive_columns(
        lookup_optional(duplicates, min_keys, ["root_set"]),
        stays=f"coalesce({sort_key} = first_place, true)",
    )
    affected = materialize(flagged.where("NOT stays OR n_rows > 1"))
    deduplicated = semi_join_documents(docs, affected.where("stays")).dropDuplicates(
        ["doc_id", "text"]
    )
    return anti_join_documents(docs, affected).union(deduplicated)


def _run_similarity_join(
    docs: DataFrame, width: int, percent: int, tile_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fully compared rows with their components, and the prefiltered singletons."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("The width must be positive and the percentage from 1 to 100.")
    use_small_batches(docs.sparkSession)
    singleton_flags = materialize(
        _prefilter_singletons(select_texts(docs), width, percent)
    )
    candidates = semi_join_documents(
        select_texts(docs), singleton_flags.where("NOT alone")
    )
    doc_sets = materialize(
        candidates.withColumn("text_hash", text_hash()).mapInArrow(
            partial(_build_shingle_set_batches, width=width),
            "doc_id long, text_hash long, n_shingles long, "
            "min_hash long, digest binary, shingles array<long>",
        )
    )
    sets = materialize(_distinct_sets(doc_sets))
    local_clusters = _search_buckets(
        sets, _assign_buckets(sets, percent), percent, tile_shingles
    )
    return doc_sets.join(
        _resolve_components(sets, local_clusters), "digest", "left"
    ), singleton_flags.where("alone")


def _shingle_sets(batch: pa.RecordBatch, width: int) -> Ragged:
    return to_sorted_sets(shingles(Words.of(batch["text"]).hashes(), width))


def _build_shingle_set_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's set, populating ``shingles`` only on its first occurrence in a task."""
    seen = set()
    for batch in bounded_batches(batches, "text"):
        sets = _shingle_sets(batch, width)
        digests = [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets]
        is_first = []
        for digest in digests:
            is_first.append(digest not in seen)
            seen.add(digest)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": sets.lengths,
                "min_hash": np.append(sets.values.view(np.int64), 0)[sets.offsets[:-1]],
                "digest": digests,
                "shingles": sets.where(np.repeat(is_first, sets.lengths)).to_lists(),
            }
        )


def _distinct_sets(doc_sets: DataFrame) -> DataFrame:
    """Deduplicate the non-empty sets, adding a ``set_id``, a ``copies`` count and a ``first_id``.

    Sets are range-partitioned by their minimum hash, which near-duplicates usually share. Their
    shingles then combine and compress within a task before any shuffle, while a large cluster
    still spans many partitions.
    """
    set_keys = ["min_hash", "digest", "n_shingles"]
    doc_sets = doc_sets.where("n_shingles > 0")
    first_id = f"coalesce(min(doc_id), {_NULL_ID_SENTINEL})"
    counts = aggregate_by(doc_sets, set_keys, copies="count(*)", first_id=first_id)
    contents = doc_sets.where("size(shingles) > 0").select(*set_keys, "shingles")
    combined = counts.unionByName(
        contents, allowMissingColumns=True
    ).repartitionByRange(*set_keys)
    agg_exprs = {
        name: f"first({name}, true)" for name in ("copies", "first_id", "shingles")
    }
    return aggregate_by(combined, set_keys, **agg_exprs).withColumn(
        "set_id", F.monotonically_increasing_id()
    )


def _prefilter_singletons(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return whether each ``doc_id`` is a proven singleton (``alone``) and, if so, ``n_shingles``.

    A document cannot link if more than 100 - ``percent`` percent of its shingles are unique to it.
    For most documents, a single hash range contains enough unique shingles to prove this, so only
    that range is counted across the corpus. All other documents proceed to the full comparison.
    """
    max_hash = min(
        math.ceil(_PREFILTER_MARGIN * (100 - percent) / 100 * 2**64), 2**64 - 1
    )

    def sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text"):
            sets = _shingle_sets(batch, width)
            in_range = sets.where(sets.values <= max_hash).to_lists()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sets.lengths,
                    "shingles": in_range,
                }
            )

    postings = docs.mapInArrow(
        sample_shingles, "doc_id long, n_shingles long, shingles array<long>"
    )
    unique_shingles = aggregate_by(
        postings.selectExpr("doc_id", "n_shingles", "explode(shingles) AS shingle"),
        ["shingle"],
        holders="count(*)",
        doc_id="max(doc_id)",
        n_shingles="max(n_shingles)",
    ).where("holders = 1")
    combined = unique_shingles.unionByName(
        docs.select("doc_id"), allowMissingColumns=True
    )
    has_unique_id = "count_if(holders IS NULL) = 1"
    exceeds_limit = (
        f"100 * count(holders) > {100 - percent} * coalesce(max(n_shingles), 0)"
    )
    return aggregate_by(
        combined,
        ["doc_id"],
        alone=f"{has_unique_id} AND {exceeds_limit}",
        n_shingles="max(n_shingles)",
    )


def _assign_buckets(sets: DataFrame, percent: int) -> DataFrame:
    """Assign buckets (``cells``) to each candidate set, so that any two linked sets share one.

    Uses prefix filtering: with shingles sorted rarest first, the first one that two linked sets
    share is followed in both by the rest of their overlap, so only shingles with a long enough
    suffix need a bucket. The bucket key is the minimum id of the sets containing the shingle, which
    maps near-duplicates to a few buckets rather than one per shingle. Common passages sort last,
    so they do not cause skew.
    """
    postings = sets.selectExpr("set_id", "explode(shingles) AS shingle")
    frequencies = aggregate_by(
        postings, ["shingle"], holders="count(*)", cell="min(set_id)"
    )
    enriched_postings = lookup_optional(
        postings, frequencies.where("holders > 1"), ["shingle"]
    )
    set_window = Window.partitionBy("set_id")
    frequency_window = set_window.orderBy(F.desc_nulls_last("holders"), "cell")
    counts = count_by(enriched_postings, ["set_id", "holders", "cell"]).withColumns(
        {
            "n_shingles": F.sum("n_rows").over(set_window),
            "rest": F.sum("n_rows").over(frequency_window),
        }
    )
    prefixes = counts.where(
        f"cell IS NOT NULL AND 100 * rest >= {percent} * n_shingles"
    )
    return materialize(
        aggregate_by(prefixes, ["set_id", "n_shingles"], cells="collect_set(cell)")
    )


def _search_buckets(
    sets: DataFrame, buckets: DataFrame, percent: int, tile_shingles: int
) -> DataFrame:
    """Find links in each bucket, splitting large buckets into tiles and grouping by tile pair."""
    assignments = buckets.selectExpr("*", "explode(cells) AS cell")
    bucket_sizes = aggregate_by(
        assignments,
        ["cell"],
        n_sets="count(*)",
        tiles=f"int(ceil(sum(greatest(n_shingles, {_MIN_LOAD})) / {tile_shingles}))",
    )
    tiled = lookup_required(
        assignments, bucket_sizes.where("n_sets > 1"), ["cell"]
    ).selectExpr(
        "set_id",
        "cell",
        "filter(cells, other -> other < cell) AS earlier_cells",
        "tiles",
        "int(pmod(xxhash64(set_id), tiles)) AS tile",
    )
    replicated = (
        broadcast_if_small(tiled, "sum(2 + size(earlier_cells))")
        .join(sets.select("set_id", "first_id", "copies", "shingles"), "set_id")
        .selectExpr("*", "explode(sequence(0, tiles - 1)) AS other")
        .selectExpr("*", "least(tile, other) AS low", "greatest(tile, other) AS high")
    )
    return replicated.groupBy("cell", "low", "high").applyInArrow(
        lambda tiles: _link_tiles(tiles, percent),
        "set_id long, n_links long, root_id long, root_set long",
    )


def _link_tiles(tiles: pa.Table, percent: int) -> pa.Table:
    """Find links within one tile or between two; return each linked set's local root and link count.

    Pairs that also share an earlier bucket are skipped here, so every link is counted once.
    """
    tiles = tiles.sort_by([("first_id", "ascending"), ("set_id", "ascending")])
    sets = Ragged.of_lists(tiles["shingles"])
    copies = tiles["copies"].to_numpy()
    tile_ids = tiles["tile"].to_numpy()
    is_single_tile = tiles["low"][0] == tiles["high"][0]
    deltas = _xor_with_majority(sets)
    delta_index = InvertedIndex(deltas)
    earlier_bucket_index = InvertedIndex(Ragged.of_lists(tiles["earlier_cells"]))

    # Sets A and B are linked if (100 + percent) * |A xor B| <= (100 - percent) * (|A| + |B|).
    # Their deltas have the same symmetric difference, which gives the deltas' required overlap.
    sizes, delta_sizes = sets.lengths, deltas.lengths
    overlap_terms = (100 + percent) * delta_sizes - (100 - percent) * sizes
    positions = np.arange(len(sets))
    roots = positions.copy()
    n_links = np.zeros(len(sets), np.int64)
    for query in positions:
        is_candidate = (
            positions < query if is_single_tile else tile_ids < tile_ids[query]
        )
        is_candidate[earlier_bucket_index.sharing(query)] = False
        if not is_candidate.any():
            continue
        min_overlap = -(
            -(overlap_terms + overlap_terms[query]) // (2 * (100 + percent))
        )
        is_linked = is_candidate & (min_overlap <= 0)
        to_verify = (
            is_candidate
            & ~is_linked
            & (min_overlap <= np.minimum(delta_sizes, delta_sizes[query]))
        )
        if to_verify.any():
            hits, overlaps = delta_index.divide_skip(
                query, int(min_overlap[to_verify].min()), to_verify
            )
            is_linked[hits[overlaps >= min_overlap[hits]]] = True
        if is_linked.any():
            n_links[query] += copies[is_linked].sum()
            n_links[is_linked] += copies[query]
            merge_mask = np.zeros(len(sets), bool)
            merge_mask[roots[is_linked]] = merge_mask[roots[query]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()

    root_cols = {
        "root_id": tiles["first_id"].take(roots),
        "root_set": tiles["set_id"].take(roots),
    }
    return pa.table(
        {"set_id": tiles["set_id"], "n_links": n_links, **root_cols}
    ).filter(n_links > 0)


def _xor_with_majority(sets: Ragged) -> Ragged:
    """XOR each set with a large group's majority shingles, so those are listed only where absent.

    This preserves pairwise symmetric differences but shortens the inverted lists of a large
    cluster of near-duplicates.
    """
    tokens, codes, frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    majority_mask = frequencies > max(len(sets) // 2, _DENSE_GROUP_SIZE)
    if not majority_mask.any():
        return sets
    rows = sets.row_numbers()
    is_majority = majority_mask[codes]
    is_missing = np.ones((len(sets), majority_mask.sum()), bool)
    is_missing[rows[is_majority], np.cumsum(majority_mask)[codes[is_majority]] - 1] = (
        False
    )
    missing_rows, missing_cols = np.nonzero(is_missing)
    rows = np.concatenate((rows[~is_majority], missing_rows))
    values = np.concatenate(
        (sets.values[~is_majority], tokens[majority_mask][missing_cols])
    )
    lengths = np.bincount(rows, minlength=len(sets))
    return Ragged(values[np.argsort(rows, kind="stable")], lengths_to_offsets(lengths))


def _resolve_components(sets: DataFrame, local_clusters: DataFrame) -> DataFrame:
    """Return each set's ``digest``, ``n_links`` and its component's ``root_id`` and ``root_set``.

    A local cluster's root is its first set in id order, so most buckets already agree. Only the
    different roots assigned to the same set still need to be merged.
    """
    combined = sets.selectExpr(
        "set_id", "digest", "first_id", "copies - 1 AS n_links"
    ).unionByName(
        local_clusters.selectExpr(
            "set_id", "n_links", "struct(root_id, root_set) AS root"
        ),
        allowMissingColumns=True,
    )
    set_roots = materialize(
        aggregate_by(
            combined,
            ["set_id"],
            digest="max(digest)",
            first_id="max(first_id)",
            n_links="sum(n_links)",
            node="min(root)",
            others="array_remove(collect_set(root), min(root))",
        )
    )
    components = connected_components(set_roots.selectExpr("node", "explode(others)"))
    return lookup_optional(set_roots, components, ["node"]).selectExpr(
        "digest",
        "n_links",
        "coalesce(component.root_id, node.root_id, first_id) AS root_id",
        "coalesce(component.root_set, node.root_set, set_id) AS root_set",
    )
