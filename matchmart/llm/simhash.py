"""SimHash fingerprints (Charikar, 2002) and near-duplicate search within a Hamming radius.

The search uses the permuted block tables of Manku, Jain and Das Sarma (2007). The implementation
uses only built-in Spark functions.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.documents import broadcast_if_small, text_or_empty
from matchmart.llm.expressions import let
from matchmart.llm.words import WORD_PATTERN
from matchmart.operators.aggregates import aggregate_by
from matchmart.operators.joins import lookup_optional
from matchmart.sources.scratch import materialize

BITS = 64

_MAX_OCCURRENCES = 3
_MAX_WEIGHT = 10


def simhash(docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return each document's ``keys`` and the 64-bit ``fingerprint`` of its full text.

    Each bit is a weighted majority vote over the hashes of the lowercased words, counting at most
    three occurrences per word. A word's weight is its byte length minus two, clamped to [1, 10].
    Long words tend to be rare, so this approximates inverse document frequency while keeping
    fingerprints comparable across corpora.

    Ties resolve to 0, so null text or text with no words has fingerprint 0. Rows with the same
    keys, including null keys, are aggregated into one row, so duplicating a row has no effect.
    Empty input produces empty output.
    """
    capped_words = let(
        F.sort_array(
            F.regexp_extract_all(F.lower(text_or_empty()), F.lit(WORD_PATTERN), 0)
        ),
        lambda words: F.filter(
            words, lambda word, i: ~word.eqNullSafe(F.get(words, i - _MAX_OCCURRENCES))
        ),
    )
    key_cols = [f"key_{n}" for n in range(len(keys))]
    terms = docs.select(*keys, F.explode_outer(capped_words)).toDF(*key_cols, "word")
    weight = f"least(greatest(octet_length(word) - 2, 1), {_MAX_WEIGHT})"
    hashes = terms.selectExpr(
        *key_cols, "xxhash64(word) AS hash", f"nvl2(word, {weight}, 0L) AS weight"
    )

    # Each sum packs the counters for two bit positions into its 32-bit halves. A text's total
    # weight never exceeds its byte length, so neither counter can overflow.
    low_bits = range(BITS // 2)
    bit_sums = {
        f"ayes_{bit}": f"sum((hash >> {bit} & {1 << 32 | 1}) * weight)"
        for bit in low_bits
    }
    totals = aggregate_by(hashes, key_cols, total="sum(weight)", **bit_sums)
    counts = [f"{n} & {(1 << 32) - 1}" for n in bit_sums] + [
        f"shiftright({n}, 32)" for n in bit_sums
    ]
    fingerprint_expr = (
        f"aggregate(array({', '.join(reversed(counts))}), 0L, "
        "(bits, ayes) -> shiftleft(bits, 1) | bigint(2 * ayes > total))"
    )
    return totals.selectExpr(*key_cols, fingerprint_expr).toDF(*keys, "fingerprint")


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def to_hex(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def find_near_duplicate_pairs(
    fingerprints: DataFrame, radius: int = 3, n_blocks: int = 6, tile_size: int = 256
) -> DataFrame:
    """Return all pairs of distinct fingerprints within Hamming distance ``radius``, in both orders.

    The input has ``doc_id`` and ``fingerprint``; the output has ``fingerprint`` and ``neighbour``.
    Fingerprints are deduplicated first, so duplicate documents don't multiply the pairs.
    """
    matches = _find_neighbours(
        _group_by_fingerprint(fingerprints), radius, n_blocks, tile_size
    )
    return matches.selectExpr(
        "fingerprint", "explode(neighbours.fingerprint) AS neighbour"
    )


def count_near_duplicates(
    fingerprints: DataFrame, radius: int = 3, n_blocks: int = 6, tile_size: int = 256
) -> DataFrame:
    """Add ``n_near``, the number of other rows within ``radius`` bits, and ``first_near_id``.

    ``first_near_id`` is the minimum id among those rows and the row itself. Both columns are null
    when the fingerprint is null.
    """
    groups = _group_by_fingerprint(fingerprints)
    neighbour_stats = _find_neighbours(groups, radius, n_blocks, tile_size).selectExpr(
        "fingerprint",
        "aggregate(neighbours.copies, 0L, (total, copies) -> total + copies) AS copies",
        "array_min(neighbours.first_id) AS first_id",
    )
    totals = aggregate_by(
        neighbour_stats.unionByName(groups),
        ["fingerprint"],
        n_near="sum(copies) - 1",
        first_near_id="min(first_id)",
    )
    return lookup_optional(
        fingerprints.drop("n_near", "first_near_id"), totals, ["fingerprint"]
    )


def _group_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
    non_null = fingerprints.where("fingerprint IS NOT NULL")
    return materialize(
        aggregate_by(
            non_null, ["fingerprint"], copies="count(*)", first_id="min(doc_id)"
        )
    )


def _table_masks(radius: int, n_blocks: int) -> list[int]:
    """Return one bitmask per table, selecting the blocks that form its permuted prefix.

    ``radius`` differing bits affect at most ``radius`` blocks, so any pair within the radius has
    the same prefix in at least one table.
    """
    if not 0 <= radius < n_blocks <= BITS:
        raise ValueError(
            f"There must be more blocks than the radius, and at most {BITS}."
        )
    bounds = [1 << (BITS * n // n_blocks) for n in range(n_blocks + 1)]
    block_masks = [high - low for low, high in zip(bounds, bounds[1:])]
    masks = map(sum, combinations(block_masks, n_blocks - radius))
    return [mask - (mask >> (BITS - 1) << BITS) for mask in masks]


def _find_neighbours(
    groups: DataFrame, radius: int, n_blocks: int, tile_size: int
) -> DataFrame:
    """Return the ``neighbours`` of each ``fingerprint``, split across rows without duplicates.

    Fingerprints are bucketed by their prefix in each table. To handle skew, large buckets are
    split into tiles and each pair of tiles is compared independently. A pair of fingerprints is
    emitted only by the first table in which they share a bucket.
    """
    masks = f"array({', '.join(f'{mask}L' for mask in _table_masks(radius, n_blocks))})"
    bucket_keys = ["table_no", "leading"]
    entries = groups.selectExpr("*", f"posexplode({masks}) AS (table_no, mask)")
    entries = entries.selectExpr(
        "table_no", "fingerprint & mask AS leading", *groups.columns
    )
    sizes = aggregate_by(
        entries, bucket_keys, n="count(*)", tiles=f"int(ceil(count(*) / {tile_size}))"
    )
    candidates = entries.join(
        broadcast_if_small(sizes.where("n > 1").drop("n")), bucket_keys
    )
    tiles = materialize(
        aggregate_by(
            candidates.selectExpr(
                "*", "int(pmod(xxhash64(fingerprint), tiles)) AS tile"
            ),
            [*bucket_keys, "tiles", "tile"],
            members=f"collect_list(struct({', '.join(groups.columns)}))",
        )
    )
    probes = tiles.selectExpr(
        *bucket_keys, "members AS own", "explode(sequence(0, tiles - 1)) AS tile"
    )
    diff_bits = "(one.fingerprint ^ other.fingerprint)"
    is_neighbour = (
        f"bit_count({diff_bits}) <= {radius} AND {diff_bits} <> 0 AND "
        f"array_position(transform({masks}, mask -> {diff_bits} & mask), 0L) = table_no + 1"
    )
    return (
        probes.join(tiles, [*bucket_keys, "tile"])
        .selectExpr(
            "inline(transform(own, one -> named_struct('fingerprint', one.fingerprint, "
            f"'neighbours', filter(members, other -> {is_neighbour}))))"
        )
        .where("size(neighbours) > 0")
    )
