"""Pair generation whose cost scales with the number of output pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchmart.operators.aggregates import count_by
from matchmart.operators.joins import lookup_required, lookup_by_roles
from matchmart.operators.reshape import derive_columns


def generate_pairs_by_key(
    df: DataFrame, keys: Sequence[str], member_col: str, block_size: int = 256
) -> DataFrame:
    """Generate all pairs of members within each key, with ``first`` less than ``second``.

    Members must be distinct within their key. Groups larger than ``block_size`` are split into
    blocks, and each pair of blocks gets its own join key, so no task handles an entire large group.
    """
    group_sizes = count_by(df, keys, "_size").where("_size > 1")
    n_blocks = f"int(ceil(_size / {block_size}))"
    with_blocks = derive_columns(
        lookup_required(df, group_sizes, keys),
        _block=f"pmod(hash({member_col}), {n_blocks})",
        _blocks=f"sequence(0, {n_blocks} - 1)",
    )
    left = with_blocks.selectExpr(
        *keys, f"{member_col} AS first", "_block AS _row", "explode(_blocks) AS _column"
    )
    right = with_blocks.selectExpr(
        *keys,
        f"{member_col} AS second",
        "explode(_blocks) AS _row",
        "_block AS _column",
    )
    pairs = left.join(right, [*keys, "_row", "_column"]).where("first < second")
    return pairs.select(*keys, "first", "second")


def find_one_edit_pairs(df: DataFrame, column: str) -> DataFrame:
    """Find all (``first``, ``second``) pairs at Levenshtein distance 1 among distinct strings.

    Each string is hashed with a wildcard replacing each character, and with a wildcard inserted at
    each position. Strings one edit apart share such a pattern, so joining on it yields only true
    pairs, no matter how many strings share a prefix or suffix.
    """
    # There is one pattern per character, so pattern rows carry a digest instead of the full string.
    digests = df.selectExpr(
        f"{column} AS text", f"unhex(sha2({column}, 256)) AS digest"
    )

    def build_patterns(n_replaced: int) -> DataFrame:
        positions = digests.where(f"length(text) >= {n_replaced}").selectExpr(
            "*", f"explode(sequence(0, length(text) - {n_replaced})) AS cut"
        )
        pattern = (
            f"xxhash64(cut, left(text, cut), substring(text, cut + {1 + n_replaced}))"
        )
        return positions.selectExpr(f"{pattern} AS pattern", "digest")

    substitution_patterns = build_patterns(n_replaced=1)
    insertion_patterns = build_patterns(n_replaced=0)
    substitution_pairs = generate_pairs_by_key(
        substitution_patterns, ["pattern"], "digest"
    )
    insertion_pairs = substitution_patterns.toDF("pattern", "first").join(
        insertion_patterns.toDF("pattern", "second"), "pattern"
    )
    digest_pairs = (
        substitution_pairs.unionByName(insertion_pairs)
        .selectExpr("first AS a", "second AS b")
        .distinct()
    )
    text_pairs = lookup_by_roles(
        digest_pairs, digests, "digest", "text", first="a", second="b"
    )
    return text_pairs.where("levenshtein(first, second, 1) = 1").select(
        "first", "second"
    )
