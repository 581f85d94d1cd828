"""Licence detection by sentence matching (German, Manabe and Inoue, 2010).

Each text is split into sentences. Those containing a legal keyword are normalised and mapped to
known sentence identifiers, and ordered rules are matched against the sequence of identifiers.
Everything runs in a single scan, using only built-in Spark functions.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.documents import select_texts
from matchmart.llm.expressions import let
from matchmart.llm.license_rules import (
    CATEGORIES,
    LEGAL_KEYWORDS,
    NORMALIZATION_RULES,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN,
    UNKNOWN_GRANT_PATTERN,
    LicenseRule,
)

# Don't split on "v. 2" or on a single line break, since notices are usually hard-wrapped.
_SENTENCE_END = r"[.!?](?<!\bv\.)\s|\n[^\p{L}\p{N}\n]*+\n"


def scan_licenses(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``sentence_ids``, ``licenses`` and ``category``.

    Sentence identifiers are in text order, and licences are SPDX identifiers in alphabetical
    order. The category is that of the most restrictive licence. A bare mention of a licence or a
    negated grant is not a match.

    A text that is null, empty or has no notice gets two empty arrays and the category ``none``.
    The result has one row per input row, including duplicates and rows with a null id.
    """
    sentences = let(F.lower("text"), _extract_legal_sentences)
    ids = F.transform(
        F.transform(sentences, _normalize), lambda s: _match_sentence_ids(s, patterns)
    )
    sequences = select_texts(docs).select(
        "doc_id", F.coalesce(F.flatten(ids), F.array()).alias("sentence_ids")
    )
    matched = sequences.withColumn("rules", _match_rules(F.col("sentence_ids"), rules))
    category_index = F.coalesce(F.array_max("rules.strictness") + 1, F.lit(0))
    return matched.select(
        "doc_id",
        "sentence_ids",
        F.sort_array(F.array_distinct("rules.license")).alias("licenses"),
        F.lit(["none", *CATEGORIES])[category_index].alias("category"),
    )


def _extract_legal_sentences(text: Column) -> Column:
    """Return the sentences with a legal keyword. Most texts have none and skip the split."""
    return F.when(
        _has_legal_keyword(text),
        F.filter(F.split(text, _SENTENCE_END), _has_legal_keyword),
    )


def _has_legal_keyword(text: Column) -> Column:
    return reduce(or_, map(text.contains, LEGAL_KEYWORDS))


def _normalize(sentence: Column) -> Column:
    for pattern, replacement in NORMALIZATION_RULES:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.trim(sentence)


def _match_sentence_ids(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return a normalised sentence's identifiers in order. Merged lines may produce several."""
    positions = F.array(
        *(F.regexp_instr(sentence, F.lit(regex)) for regex in patterns.values())
    )
    entries = F.arrays_zip(
        positions.alias("position"), F.lit(list(patterns)).alias("name")
    )
    matched_ids = F.sort_array(F.filter(entries, lambda entry: entry["position"] > 0))[
        "name"
    ]
    fallback_ids = F.array_repeat(
        F.lit(UNKNOWN), sentence.rlike(UNKNOWN_GRANT_PATTERN).cast("int")
    )
    return let(
        matched_ids, lambda ids: F.when(F.size(ids) > 0, ids).otherwise(fallback_ids)
    )


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the matching rules, each with its ``license`` and its category's ``strictness``."""

    def rule_to_struct(rule: LicenseRule) -> Column:
        pattern_parts = (
            f"(?:<{re.escape(sentence_id.rstrip('?'))}>){'?' * sentence_id.endswith('?')}"
            for sentence_id in rule.sentences.split()
        )
        return F.struct(
            F.lit(rule.license).alias("license"),
            F.lit(CATEGORIES.index(rule.category)).alias("strictness"),
            F.lit("".join(pattern_parts)).alias("pattern"),
            F.lit(rule.fallback).alias("fallback"),
        )

    def make_state(unmatched: Column, applied: Column) -> Column:
        return F.struct(unmatched.alias("unmatched"), applied.alias("applied"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        unmatched = acc["unmatched"]
        applied = acc["applied"]
        eligible = (unmatched != "") & ~(rule["fallback"] & (F.size(applied) > 0))
        updated = make_state(
            F.regexp_replace(unmatched, rule["pattern"], "<>"),
            F.array_append(applied, rule),
        )
        return F.when(
            eligible & F.regexp_like(unmatched, rule["pattern"]), updated
        ).otherwise(acc)

    rule_array = F.array(*map(rule_to_struct, rules))
    sequence = F.array_join(
        F.transform(sentence_ids, lambda s: F.format_string("<%s>", s)), ""
    )
    return F.aggregate(
        rule_array, make_state(sequence, F.slice(rule_array, 1, 0)), apply_rule
    )["applied"]
