"""Test URL rules on handwritten cases and the model on held-out sites. All URLs are synthetic."""

import random

import pytest

from matchmart.llm.url_filter import UrlRule, fit_url_model, classify_urls
from matchmart.sources.tables import create_small_dataframe
from tests.comparing import collect_rows, sorted_rows
from tests.llm.corpora import generate_text, create_docs_df

RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("allow", "example.com", "/en/"),
]
LABELLED_SCHEMA = "url string, blocked boolean"


def create_pages_df(spark, urls):
    return create_docs_df(spark, enumerate(urls), "url string").withColumnRenamed(
        "doc_id", "page_id"
    )


def labelled_urls(seed):
    rng = random.Random(seed)
    for _ in range(100):
        site, page = generate_text(rng, 2).split()
        yield f"https://{site}.example/{page}", False
        yield f"https://{site}.example/news/casino-{page}", False
        yield f"https://{site}-casino.example/{page}", True
        yield f"https://{site}.example/warez/{page}", True


@pytest.fixture(scope="module")
def model(spark):
    rows = [*labelled_urls(seed=1), (None, True), ("https://a.example/", None)]
    return fit_url_model(
        create_small_dataframe(spark, rows, LABELLED_SCHEMA).coalesce(1)
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://WWW.Example.COM/en/a?b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
        ),
        ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
        ("http://example.com?x=/en/", "example.com", "", None),
        ("http://example.com:80/en/", "example.com:80", "/en/", None),
        ("a://Écom/\nb://c#d", "Écom", "/\nb://c", None),
        ("example.com/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    classified_df = classify_urls(
        create_pages_df(spark, [case[0] for case in cases]), RULES, None
    )
    assert sorted_rows(classified_df) == [
        (n, *case[1:], "block" if n == 1 else "allow", 0)
        for n, case in enumerate(cases)
    ]


def test_model_accuracy_on_held_out_urls(spark, model):
    urls, blocked = zip(*labelled_urls(seed=2))
    verdicts = sorted_rows(
        classify_urls(create_pages_df(spark, urls), [], model), "page_id", "verdict"
    )
    assert sum(
        (verdict == "block") == blocked[n] for n, verdict in verdicts
    ) >= 0.98 * len(urls)


def test_rule_overrides_model_and_edge_case_urls_are_classified(spark, model):
    urls = ["https://casino.com/warez/", None, "http://" + "x" * 200_000, None]
    actual = sorted_rows(classify_urls(create_pages_df(spark, urls), RULES, model))
    assert actual[0][4] == "allow" and actual[0][5] > 0.5
    assert actual[1][1:] == actual[3][1:]
    assert all(
        verdict in ("allow", "block") and 0 <= score <= 1
        for *_, verdict, score in actual
    )
    assert collect_rows(classify_urls(create_pages_df(spark, []), RULES, model)) == []


@pytest.mark.parametrize("rows", [[], [("https://a.example/", True)]])
def test_fit_returns_none_without_both_classes(spark, rows):
    assert fit_url_model(create_small_dataframe(spark, rows, LABELLED_SCHEMA)) is None
