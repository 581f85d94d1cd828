"""Personal data (PII) detection using weak supervision.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. Labeler
reliabilities are estimated from their agreement across the corpus, and a span classifier is
trained on the resulting soft labels. Texts and candidates are processed with built-in Spark
functions only and are never shuffled; training uses just the counts of distinct vote patterns.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm import weak_supervision
from matchmart.llm.documents import select_texts
from matchmart.llm.expressions import let, prefix_scan
from matchmart.llm.personal_data_rules import (
    VALIDATED_KINDS,
    LABELERS,
    LEARNED_KINDS,
    is_valid_match,
    votes,
)
from matchmart.operators.aggregates import count_by
from matchmart.sources.scratch import materialize

PII_KINDS = (*VALIDATED_KINDS, *LEARNED_KINDS)

_CONTEXT_CHARS = 40
# Minimum length for reporting a fragment of a predicted span trimmed by a validated span.
_MIN_REMAINDER_CHARS = 7
# A candidate's features are its kind, its length bucket and its digit-ratio bucket.
_BANDS = 4
_N_FEATURES = len(PII_KINDS) + 2 * _BANDS


class SpanModel(NamedTuple):
    """Each labeler's estimated reliability, and the weights of the span classifier."""

    reliabilities: dict[str, float]
    intercept: float
    vote_weights: list[float]
    feature_weights: list[float]


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return each document's ``doc_id`` and PII ``spans``, fitting a model if none is given.

    Each span has a ``kind``, a zero-based ``start`` and exclusive ``end`` in code points, and a
    ``checked`` flag for validated email addresses, IP addresses, card numbers and international
    phone numbers. Validated spans are always reported. The classifier also predicts obfuscated
    emails, street addresses, secrets, other identifying numbers and names, which are trimmed to
    exclude the validated spans. Spans are sorted by start, with ties in :data:`PII_KINDS` order.

    Texts are searched in full, and a null or empty text has no spans. The result has one row per
    input row, including duplicates and rows with a null id.
    """
    candidates = find_candidates(docs)
    if model is None:
        candidates = materialize(candidates)
        model = fit_span_model(candidates)
    accepted = F.filter(
        "candidates", lambda span: span["checked"] | (_log_odds(span, model) > 0)
    )
    spans = F.transform(
        let(F.sort_array(accepted), _resolve_overlaps),
        lambda span: F.struct(
            F.lit(list(PII_KINDS))[span["kind_no"]].alias("kind"),
            *(span[field].alias(field) for field in ("start", "end", "checked")),
        ),
    )
    return candidates.select("doc_id", spans.alias("spans"))


def find_candidates(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its ``candidates``: spans with their votes and features."""
    text = F.col("text")
    has_digit = F.col("has_digit")
    prefilters = {
        "email": text.contains("@"),
        "ip": has_digit,
        "card": has_digit,
        "phone": has_digit & text.contains("+"),
    }
    learned_pattern = r"(?<![\p{L}\p{N}_])(?:" + "|".join(LEARNED_KINDS.values()) + ")"
    raw_matches = (
        _find_matches(prefilters[kind], pattern, kind)
        for kind, pattern in VALIDATED_KINDS.items()
    )
    matches = F.concat(
        F.filter(
            F.concat(*raw_matches),
            lambda match: is_valid_match(match["kind"], match["value"]),
        ),
        _find_matches(F.lit(True), learned_pattern, None),
    )
    texts = select_texts(docs).withColumn("has_digit", text.rlike("[0-9]"))
    return texts.select(
        "doc_id", F.transform(matches, _featurize_match).alias("candidates")
    )


def fit_span_model(candidates: DataFrame) -> SpanModel:
    """Fit on all :func:`find_candidates` output. With no candidates, reliabilities are equal."""
    spans = candidates.selectExpr("inline(candidates)")
    patterns = sorted(count_by(spans, ["votes", "features"]).collect())
    vote_matrix = np.array([row.votes for row in patterns], float).reshape(
        -1, len(LABELERS)
    )
    counts = np.array([row.n_rows for row in patterns], float)
    features = np.zeros((len(patterns), _N_FEATURES))
    for feature_vector, row in zip(features, patterns):
        feature_vector[row.features] = 1

    reliabilities = weak_supervision.estimate_reliabilities(vote_matrix, counts)
    intercept, *weights = weak_supervision.train_classifier(
        vote_matrix, features, counts, reliabilities
    ).tolist()
    by_labeler = dict(zip(LABELERS, reliabilities.tolist()))
    return SpanModel(
        by_labeler, intercept, weights[: len(LABELERS)], weights[len(LABELERS) :]
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def _find_matches(prefilter: Column, pattern: str, kind: str | None) -> Column:
    """Return the leftmost matches in ``text``, each with its end offset and preceding context.

    Spark doesn't return match offsets, so they are computed as a running sum of the lengths of the
    alternating gaps and matches.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(lengths, lambda acc, length: acc + length),
            lambda end, i: F.struct(
                F.lit(kind).cast("string").alias("kind"),
                values[i].alias("value"),
                end.alias("end"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split("text", pattern))
        return let(gaps, lambda bound_gaps: build_matches(values, bound_gaps))

    search_text = F.when(prefilter, F.col("text")).otherwise("")
    return let(F.regexp_extract_all(search_text, F.lit(pattern), 0), locate_matches)


def _featurize_match(match: Column) -> Column:
    value = match["value"]
    length = F.length(match["value"])
    validated = match["kind"].isNotNull()
    kind_cases = (
        F.when(value.rlike(rf"^(?:{pattern})\z"), kind)
        for kind, pattern in LEARNED_KINDS.items()
    )
    kind_index = (
        F.array_position(F.lit(list(PII_KINDS)), F.coalesce(match["kind"], *kind_cases))
        - 1
    )
    buckets = (
        F.log2(length) - 2,
        _BANDS * F.regexp_count(value, F.lit("[0-9]")) / length,
    )
    bucket_features = [
        len(PII_KINDS)
        + i * _BANDS
        + F.greatest(F.lit(0), F.least(bucket.cast("int"), F.lit(_BANDS - 1)))
        for i, bucket in enumerate(buckets)
    ]
    return let(
        kind_index.cast("int"),
        lambda kind: F.struct(
            (match["end"] - length).alias("start"),
            kind.alias("kind_no"),
            match["end"].alias("end"),
            validated.alias("checked"),
            votes(value, match["before"], validated).alias("votes"),
            F.array(kind, *bucket_features).alias("features"),
        ),
    )


def _log_odds(span: Column, model: SpanModel) -> Column:
    terms = F.concat(
        F.zip_with(
            span["votes"], F.lit(model.vote_weights), lambda vote, weight: vote * weight
        ),
        F.transform(
            span["features"], lambda feature: F.lit(model.feature_weights)[feature]
        ),
    )
    return F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)


def _resolve_overlaps(spans: Column) -> Column:
    """Keep validated spans and trim predicted spans around them. Input must be sorted by start.

    Predicted spans are trimmed rather than dropped because a card number directly after an IP
    address forms a single candidate with it and must still be reported. They never overlap each
    other, so only the latest one can be active between two consecutive starts.
    """

    def make_state(validated_end: Column, predicted: Column) -> Column:
        return F.struct(validated_end.alias("covered_to"), predicted.alias("added"))

    def span_to_state(span: Column) -> Column:
        return make_state(F.when(span.checked, span.end), F.when(~span.checked, span))

    def merge_states(acc: Column, current: Column) -> Column:
        validated_end = F.greatest(acc.covered_to, current.covered_to)
        return make_state(validated_end, F.coalesce(current.added, acc.added))

    def emit_spans(state: Column, i: Column) -> Column:
        span, predicted = spans[i], state.added
        start = F.greatest(span.start, state.covered_to)
        end = F.least(predicted.end, F.get(spans, i + 1).start)
        is_long_enough = end - start >= F.least(
            predicted.end - predicted.start, F.lit(_MIN_REMAINDER_CHARS)
        )
        trimmed = predicted.withField("start", start).withField("end", end)
        return F.array(F.when(span.checked, span), F.when(is_long_enough, trimmed))

    states = prefix_scan(F.transform(spans, span_to_state), merge_states)
    return F.filter(
        F.flatten(F.transform(states, emit_spans)), lambda span: span.isNotNull()
    )
