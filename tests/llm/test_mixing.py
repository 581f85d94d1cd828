"""Test data mixing for target sizes, determinism, and inclusion probabilities."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from matchmart.llm.mixing import assign_round_robin_weights, apply_mix_plan, plan_mix
from matchmart.llm.queries import standard_mix
from matchmart.sources.tables import create_small_dataframe
from tests.comparing import collect_rows, sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    create_docs_df,
    reference_words,
)

SOURCE_SCHEMA = "text string, source string"


def create_weights_df(spark, **weights_by_source):
    return create_small_dataframe(
        spark, weights_by_source.items(), "source string, weight double"
    )


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    names = ["b", None, "a10", "\U0001f41d", "\uffff", "a2", "B"]
    docs = create_docs_df(
        spark, [(n, "", name) for n, name in enumerate(names * 2)], SOURCE_SCHEMA
    )
    weights = dict(collect_rows(assign_round_robin_weights(docs, (3, 1, 2))))
    assert weights == {
        "B": 3,
        "a10": 1,
        "a2": 2,
        "b": 3,
        "\uffff": 1,
        "\U0001f41d": 2,
        None: 3,
    }


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark, capsys):
    doc_counts = {"a": 10, "b": 14, "c": 46, None: 30}
    rows = [
        (source, "word " * 10)
        for source, n_docs in doc_counts.items()
        for _ in range(n_docs)
    ]
    docs = create_docs_df(
        spark,
        [(n, text, source) for n, (source, text) in enumerate(rows)],
        SOURCE_SCHEMA,
    )
    # Splitting 1,500 words 3:1:2:3 caps source a, then null; b and c share the remaining 700.
    plan = standard_mix(docs)
    by_source = plan.groupBy("doc.source", "source_size", F.round("target", 3))
    assert sorted_rows(by_source.agg(F.sum(F.col("copies") * F.col("size")))) == [
        ("a", 100, 200, 200),
        ("b", 140, 233.333, 230),
        ("c", 460, 466.667, 470),
        (None, 300, 600, 600),
    ]
    assert apply_mix_plan(plan).columns == docs.columns
    assert apply_mix_plan(plan).count() == 150
    assert_native_plan(plan, capsys)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_skewed_document_sizes_approximate_targets_regardless_of_row_order(spark):
    rng = random.Random(3)
    texts = [
        "w " * int(rng.lognormvariate(4, 1.2)) for _ in range(6000)
    ] + EDGE_CASE_TEXTS
    rows = [(n, text, rng.choice("aaaaabcde")) for n, text in enumerate(texts)]
    columns = ("doc.doc_id", "doc.source", "target", "size", "copies")
    plan = sorted_rows(
        standard_mix(create_docs_df(spark, rows, SOURCE_SCHEMA)), *columns
    )
    assert (
        sorted_rows(
            standard_mix(create_docs_df(spark, rows[::-1], SOURCE_SCHEMA)), *columns
        )
        == plan
    )
    assert [row[3] for row in plan] == [len(reference_words(text)) for text in texts]
    docs_by_source = defaultdict(list)
    for _, source, target, size, copies in plan:
        docs_by_source[source, target].append((size, copies))
    for (_, target), docs in docs_by_source.items():
        sizes, copies = zip(*docs)
        assert abs(sum(size * n for size, n in docs) - target) <= max(sizes) / 2
        assert max(copies) <= min(min(copies) + 1, 2)


def test_fixed_size_sample_follows_unequal_inclusion_probabilities(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "'a' AS source", "id % 3 + 1 AS grade"
    )
    plan = plan_mix(
        docs,
        create_weights_df(spark, a=1.0),
        0.4,
        size=F.lit(1),
        preference=docs.grade / 4,
    )
    grade_stats = sorted_rows(
        plan.groupBy("doc.grade").agg(F.avg("inclusion"), F.sum("copies"))
    )
    assert [inclusion for _, inclusion, _ in grade_stats] == pytest.approx(
        [0.2, 0.4, 0.6]
    )
    assert [n for _, _, n in grade_stats] == pytest.approx([600, 1200, 1800], abs=70)
    assert sum(n for _, _, n in grade_stats) == 3600


def test_samples_duplicate_rows_together_and_excludes_unweighted_sources(spark):
    rows = [(n % 10 or None, "w w", "a") for n in range(20)] + [
        (30, "w " * 40, "b"),
        (31, "", "c"),
    ]
    plan = plan_mix(
        create_docs_df(spark, rows, SOURCE_SCHEMA),
        create_weights_df(spark, a=1.0, c=5.0, gone=9.0),
        0.25,
    )
    copies = collect_rows(plan.groupBy("doc.doc_id").sum("copies"))
    assert sorted(n for _, n in copies) == [0] * 7 + [2] * 5
    assert dict(copies)[30] == dict(copies)[31] == 0


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(standard_mix(create_docs_df(spark, [], SOURCE_SCHEMA))) == []
