"""Source mixing to target weights using Pareto order sampling (Rosén, 1997).

Only built-in Spark functions are used. No step sorts or collects an entire source: each source's
rank cutoff is located with a histogram, and only the bin containing it is sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.llm.documents import text_or_empty
from matchmart.llm.words import WORD_PATTERN
from matchmart.operators.aggregates import aggregate_by
from matchmart.operators.keys import assign_surrogate_keys
from matchmart.operators.reshape import derive_columns
from matchmart.sources.scratch import materialize, materialize_with_metrics

# A document of this many words has half the default preference of a very long one.
_FRAGMENT_WORDS = 50
_RANK_BINS = 1024


def word_count() -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign weights round-robin to each ``source``, in code point order with nulls last."""
    sources = docs.selectExpr("struct(source IS NULL, source) AS place").distinct()
    weights = F.array(*(F.lit(float(weight)) for weight in weight_cycle))
    return assign_surrogate_keys(sources, "place", "turn", start=0).select(
        "place.source",
        weights[(F.col("turn") % len(weight_cycle)).cast("int")].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_repeats: int = 2,
    size: Column | None = None,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each document as the struct ``doc``, with its number of ``copies`` in the mix.

    The budget is ``fraction`` times the corpus ``size`` (words by default), allocated to sources by
    ``weights`` (``source``, ``weight``). Each target is capped at ``max_repeats`` times the source
    size, and the excess is redistributed by weight. Sources without a positive weight are allocated
    nothing.

    Every document first gets one copy for each time its whole source fits in the target. The
    remainder is sampled, with an ``inclusion`` probability that increases with the document's
    ``preference`` (0 to 1); by default, short fragments are less likely than full texts. Documents
    are ranked by the ratio of random odds to inclusion odds. The sample size is fixed in the
    target's unit: the sample is the prefix of the ranking closest to the remainder, so a source
    misses its target by at most half a document.

    The other columns are ``size``, ``source_size`` and the source's ``target``. A null source is
    treated as a separate source, and a null or empty text has size 0. Random draws depend only on
    ``doc_id`` and ``seed``, and ties are broken by id, so results are deterministic and duplicate
    rows, with or without an id, are sampled together. Empty input returns an empty result.
    """
    if fraction < 0 or max_repeats < 1:
        raise ValueError(
            "The share can't be negative, and one repeat at least must be allowed."
        )
    size = word_count() if size is None else F.coalesce(size.cast("long"), F.lit(0))
    sized_docs = docs.select(
        F.struct("*").alias("doc"),
        # Wrap the source in a struct to make the join key null-safe.
        F.struct("source").alias("stratum"),
        size.alias("size"),
        F.lit(preference).cast("double").alias("stated"),
    )
    default_preference = f"(size + 1) / (size + 1 + {_FRAGMENT_WORDS})"
    sized_docs = derive_columns(
        sized_docs,
        doc_id="doc.doc_id",
        preference=f"least(greatest(coalesce(stated, {default_preference}), 1e-6), 1 - 1e-6)",
    )
    doc_stats = materialize(
        sized_docs.select("doc_id", "stratum", "size", "preference")
    )
    targets = materialize(
        _compute_source_targets(doc_stats, weights, fraction, max_repeats)
    )
    cutoffs = _compute_rank_cutoffs(
        _with_pareto_rank(doc_stats.join(targets, "stratum", "left"), seed)
    )
    plans = materialize(targets.join(cutoffs, "stratum", "left"))
    is_sampled = "coalesce(rank < cut OR (rank = cut AND cut_is_drawn), false)"
    return _with_pareto_rank(
        sized_docs.join(plans, "stratum", "left"), seed
    ).selectExpr(
        "doc",
        "size",
        "source_size",
        "target",
        "inclusion",
        f"certain + int({is_sampled}) AS copies",
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Explode a :func:`plan_mix` result to one row per copy, with the original document columns."""
    return plan.select("doc", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "doc.*"
    )


def _compute_source_targets(
    doc_stats: DataFrame, weights: DataFrame, fraction: float, max_repeats: int
) -> DataFrame:
    """Compute each source's ``target``, split into ``certain`` full copies and a ``remainder``."""
    sources = aggregate_by(
        doc_stats,
        ["stratum"],
        source_size="sum(size)",
        # Decimal sums are exact, so row order can't affect the sample.
        preferred="double(sum(cast(size * preference AS decimal(28, 9))))",
    )
    weights = aggregate_by(
        weights.selectExpr("struct(source) AS stratum", "weight"),
        ["stratum"],
        weight="max(weight)",
    )
    sources, totals = materialize_with_metrics(
        derive_columns(
            sources.join(weights, "stratum", "left"),
            weight="double(greatest(weight, 0))",
        ),
        size="coalesce(sum(source_size), 0)",
    )
    cap_expr = f"{max_repeats} * source_size"
    target_expr = _allocate_capped_budget(sources, fraction * totals["size"], cap_expr)
    targets = derive_columns(sources, target=target_expr)
    targets = derive_columns(
        targets, certain="int(coalesce(floor(try_divide(target, source_size)), 0))"
    )
    return derive_columns(targets, remainder="target - certain * source_size")


def _allocate_capped_budget(sources: DataFrame, budget: float, cap_expr: str) -> str:
    """Return a SQL expression for a source's weighted share of the budget, up to ``cap_expr``."""
    allocation_expr, n_capped = "0D", -1
    while True:
        is_capped = f"{allocation_expr} >= {cap_expr}"
        stats = aggregate_by(
            sources,
            [],
            n_full=f"count_if({is_capped})",
            used=f"coalesce(sum(if({is_capped}, {cap_expr}, 0)), 0)",
            open_weight=f"sum(if({is_capped}, 0, weight))",
        ).first()
        if stats.n_full <= n_capped or not stats.open_weight:
            return f"least({allocation_expr}, double({cap_expr}))"
        allocation_expr = (
            f"{float(budget - stats.used)!r}D * weight / {stats.open_weight!r}D"
        )
        n_capped = stats.n_full


def _with_pareto_rank(docs: DataFrame, seed: int) -> DataFrame:
    """Add each document's ``inclusion`` probability and its Pareto ``rank``.

    Probabilities are proportional to the preferences unless that would scale them up. In that case
    their complements are scaled instead, which keeps them below 1. Either way, the expected sample
    size equals the remainder.
    """
    inclusion = """CASE
        WHEN remainder <= 0 THEN 0D
        WHEN remainder <= preferred THEN preference * remainder / preferred
        ELSE 1 - (1 - preference) * (source_size - remainder) / (source_size - preferred) END"""
    uniform = (
        f"(shiftrightunsigned(xxhash64(bigint(doc_id), {seed}), 12) + 0.5D) / {2**52}"
    )
    with_draws = derive_columns(docs, inclusion=inclusion, uniform=uniform)
    odds_ratio = "try_divide(uniform / (1 - uniform) * (1 - inclusion), inclusion)"
    return derive_columns(
        with_draws, rank=f"struct({odds_ratio} AS odds_ratio, doc_id)"
    )


def _compute_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Return the rank at which each source fills its remainder, and whether it is included."""
    binned = derive_columns(
        ranked.where("remainder > 0"),
        bin=f"int({_RANK_BINS} * (1 - 1 / (1 + rank.odds_ratio)))",
    )
    histogram = aggregate_by(binned, ["stratum", "remainder", "bin"], size="sum(size)")
    cutoff_bins = materialize(
        _find_cutoff_step(histogram, "bin").select("stratum", "bin", "remainder")
    )
    cutoff_bin_docs = binned.drop("remainder").join(cutoff_bins, ["stratum", "bin"])
    rank_sizes = aggregate_by(
        cutoff_bin_docs, ["stratum", "remainder", "rank"], size="sum(size)"
    )
    return _find_cutoff_step(rank_sizes, "rank").selectExpr(
        "stratum", "rank AS cut", "2 * remainder >= size AS cut_is_drawn"
    )


def _find_cutoff_step(df: DataFrame, order_col: str) -> DataFrame:
    """Return each source's cutoff row, with ``remainder`` reduced by the size of earlier rows."""
    cumulative_size = F.sum("size").over(
        Window.partitionBy("stratum").orderBy(order_col)
    )
    remaining = df.withColumn(
        "remainder", F.col("remainder") - (cumulative_size - F.col("size"))
    )
    return remaining.where("remainder > 0 AND remainder <= size")
