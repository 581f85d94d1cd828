"""Test that each stage of the corpus pipeline drops exactly the expected documents."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from matchmart.llm.token_files import read_token_files
from matchmart.sources.tables import TableFolder, create_small_dataframe
from tests.comparing import collect_rows, sorted_rows
from tests.llm.corpora import apply_random_edits, generate_text, create_docs_df


def write_corpus(spark, corpus_dir, docs, labels, items):
    TableFolder(spark, str(corpus_dir)).write_all(
        {
            "documents": create_docs_df(spark, docs, "text string, source string"),
            "labels": create_small_dataframe(spark, labels, "doc_id long, quality int"),
            "benchmark": create_small_dataframe(
                spark, enumerate(items), "item_id long, text string"
            ),
        }
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    rng = random.Random(13)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    item = generate_text(rng, 30)
    texts = [generate_text(rng, rng.randint(100, 300)) for _ in range(57)]
    texts += [None, "", generate_text(rng, 20_000)]
    texts += [" | ".join(generate_text(rng, 99).upper().split()) for _ in range(20)]
    texts += [
        texts[0],
        apply_random_edits(rng, texts[1], 1),
        f"{generate_text(rng, 500)} {item} {generate_text(rng, 9)}",
    ]
    docs = [(n, text, ("a", "b", None)[n % 3]) for n, text in enumerate(texts)]
    labels = [(n, int(n < 60)) for n in range(30, 75)]
    input_path = write_corpus(spark, corpus_dir, docs + docs[5:6], labels, [item, None])
    corpus_pipeline.run_pipeline(spark, input_path, str(corpus_dir / "out"))
    return TableFolder(spark, str(corpus_dir / "out"))


def collect_doc_ids(df):
    return [doc_id for (doc_id,) in sorted_rows(df, "doc_id")]


def test_each_filter_drops_only_expected_documents(stages):
    clean_ids = list(range(60))
    assert collect_doc_ids(stages["quality"]) == sorted([*clean_ids, 5, 80, 81, 82])
    assert collect_doc_ids(stages["near_duplicates"]) == [*clean_ids, 82]
    assert collect_doc_ids(stages["decontamination"]) == clean_ids


def test_mixing_resamples_rows_unchanged_and_token_files_match(spark, stages):
    input_counts, mixed_counts = (
        Counter(collect_rows(stages[name])) for name in ("decontamination", "mixing")
    )
    assert stages["mixing"].columns == stages["quality"].columns
    assert (
        all(n <= 2 * input_counts[row] for row, n in mixed_counts.items())
        and mixed_counts != input_counts
    )
    stored_df = read_token_files(spark, f"{stages.path}/tokens")
    assert (
        collect_doc_ids(stages["token_ids"])
        == collect_doc_ids(stored_df)
        == collect_doc_ids(stages["mixing"])
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        collect_rows(
            corpus_pipeline.run_pipeline(
                spark, write_corpus(spark, tmp_path, [], [], [])
            )
        )
        == []
    )
