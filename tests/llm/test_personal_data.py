"""Test PII spans against reference regexes and handwritten cases, and training on simulated labelers.

Every name, address, number and credential in this file is synthetic test data.
"""

import random
import re

import numpy as np
import pytest

from matchmart.llm.personal_data import (
    find_candidates,
    find_personal_data,
    fit_span_model,
)
from matchmart.llm.weak_supervision import estimate_reliabilities, train_classifier
from tests.comparing import collect_rows, sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    documents,
    create_docs_df,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    products = (
        digit * (1 + n % 2) for n, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        14 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(p, 10)) for p in products) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match.group())
    ]
    return sorted(spans, key=lambda span: span[1])


def test_validated_spans_match_reference_and_classifier_spans_do_not_overlap(spark):
    rng = random.Random(10)
    fragments = "a@b.c x_ @ . . - + +1 (0) 7 25 256 0001 1.2.3.4 4111111111111111 5550100123".split()
    fragments += [
        " ",
        " ",
        "\n",
        "é",
        "\U0001f41d",
        "4111 1111 1111 1111",
        "+44 20 7946 0000",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    kinds = set()
    for (_, spans), text in zip(
        sorted_rows(find_personal_data(documents(spark, texts))), texts
    ):
        validated = [tuple(span[:3]) for span in spans if span.checked]
        assert validated == reference_spans(text)
        for predicted in (span for span in spans if not span.checked):
            assert (
                sum(
                    predicted.start < other.end and other.start < predicted.end
                    for other in spans
                )
                == 1
            )
        kinds |= {kind for kind, _, _ in validated}
    assert kinds == set(REFERENCE_RULES)


def test_classifier_detects_pii_spans_without_false_positives(spark):
    cases = {
        "Write to ann [at] example [dot] org today": [
            ("contact", "ann [at] example [dot] org")
        ],
        "We met Maria Antler and Dr. Quill Beeson.": [
            ("name", "Maria Antler"),
            ("name", "Quill Beeson"),
        ],
        "It goes to 12 Anthill Road, I think": [("address", "12 Anthill Road")],
        "Call me at 555 0100 or (202) 555-0199.": [
            ("number", "555 0100"),
            ("number", "(202) 555-0199"),
        ],
        "Mistyped: 4111111111111112, SSN 000-12-3456": [
            ("number", "4111111111111112"),
            ("number", "000-12-3456"),
        ],
        "From 192.0.2.100 4111111111111111 192.0.2.7 12": [
            ("ip", "192.0.2.100"),
            ("number", " 4111111111111111 "),
            ("ip", "192.0.2.7"),
        ],
        'password = "madeup4tests"': [("secret", "madeup4tests")],
        "On 2021-03-04 the Green Valley had 12 000 000 ants, ISBN 978-0-00-000000-2.": [],
        "See the John Antler Museum, order 1234567, and pi is 3.14159265 in utf8codec.": [],
    }
    actual = sorted_rows(find_personal_data(documents(spark, cases)))
    for (_, spans), (text, expected) in zip(actual, cases.items(), strict=True):
        assert [(kind, text[start:end]) for kind, start, end, _ in spans] == expected


def test_prefitted_model_handles_edge_cases_and_long_texts(spark, capsys):
    model = fit_span_model(find_candidates(documents(spark, [])))
    pathological_texts = [
        "1" * 90_000,
        "1 " * 50_000,
        "a" * 90_000 + "@",
        "a@b" + ".c" * 9000,
        "a@b.c " * 20_000,
    ]
    docs = create_docs_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS + pathological_texts),
            (None, "1.2.3.4"),
            (None, "1.2.3.4"),
        ],
    )
    spans_df = find_personal_data(docs, model)
    counts = [n for _, n in sorted_rows(spans_df.selectExpr("doc_id", "size(spans)"))]
    assert counts == [0] * len(EDGE_CASE_TEXTS) + [0, 0, 0, 1, 20_000, 1, 1]
    assert_native_plan(spans_df, capsys)
    assert collect_rows(find_personal_data(documents(spark, []))) == []


def test_recovers_reliabilities_and_classifier_beats_majority_vote():
    rng = np.random.default_rng(0)
    true_labels = rng.choice([-1, 1], 40_000)
    true_reliabilities = np.array([0.95, 0.9, 0.75, 0.65])
    is_correct = rng.random((len(true_labels), 4)) < true_reliabilities
    votes = (
        np.where(is_correct, 1, -1)
        * true_labels[:, None]
        * (rng.random(is_correct.shape) < 0.6)
    )
    informative_feature = (true_labels > 0) ^ (rng.random(len(true_labels)) < 0.05)
    patterns, counts = np.unique(
        np.column_stack((votes, informative_feature)), axis=0, return_counts=True
    )

    reliabilities = estimate_reliabilities(patterns[:, :4], counts)
    assert reliabilities == pytest.approx(true_reliabilities, abs=0.02)
    weights = train_classifier(patterns[:, :4], patterns[:, 4:], counts, reliabilities)
    predictions = np.sign(
        weights[0] + votes @ weights[1:5] + informative_feature * weights[5]
    )
    assert (predictions == true_labels).mean() > (
        np.sign(votes.sum(axis=1) - 0.5) == true_labels
    ).mean() + 0.02
