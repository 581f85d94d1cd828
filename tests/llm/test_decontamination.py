"""Test the containment search against a brute-force comparison of all item-document pairs."""

import random
import re
import unicodedata

import pytest

from matchmart.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from matchmart.sources.tables import create_small_dataframe
from tests.comparing import collect_rows, sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    shingle_set,
    create_docs_df,
)


def benchmark(spark, items):
    return create_small_dataframe(
        spark, enumerate(items), "item_id long, text string"
    ).coalesce(1)


def brute_force_overlaps(texts, items):
    def tokenize(text):
        return re.findall(r"(?:[^\W_]|\0)+", (text or "").casefold())

    for doc_id, doc in enumerate(map(tokenize, texts)):
        shingles_by_width = {width: shingle_set(doc, width) for width in range(1, 6)}
        for item_id, item in enumerate(map(tokenize, items)):
            item_shingles = shingle_set(item, 5)
            n_shared = (
                len(item_shingles & shingles_by_width[min(len(item), 5)]) if item else 0
            )
            if n_shared and 2 * n_shared >= len(item_shingles):
                yield doc_id, item_id, n_shared, n_shared / len(item_shingles)


@pytest.mark.parametrize("block_chars", [20_000_000, 8_000])
def test_search_matches_brute_force(spark, block_chars):
    rng = random.Random(2)
    items = [
        generate_text(rng, n) for n in (2, 4, 5, 6, 9, 12, 13, 20, 21, 37, 60, 150, 700)
    ]
    texts = []
    for item in items * 6:
        words = item.split()
        truncated = " ".join(words[: rng.randint(len(words) // 3, len(words))])
        leak = rng.choice(
            [
                item,
                item.upper(),
                ", ".join(words),
                truncated,
                apply_random_edits(rng, item, 1),
            ]
        )
        texts.append(
            f"{generate_text(rng, rng.randrange(300))} {leak} {generate_text(rng, rng.randrange(50))}"
        )
    texts += [f"{generate_text(rng, 30_000)} {items[6]}", *items, *EDGE_CASE_TEXTS]
    items += [None, "", "...", "again " * 40, items[7]]
    leaks_df = find_leaks(
        documents(spark, texts), benchmark(spark, items), block_chars=block_chars
    )
    expected = list(brute_force_overlaps(texts, items))
    assert len(expected) > 80
    assert sorted_rows(leaks_df) == expected


def test_leak_requires_at_least_half_containment(spark):
    items = benchmark(spark, ["a b c d e f g h", "s t u v w"])
    rows = [
        (1, "x a b c d e f"),
        (2, "a b c d e"),
        (3, None),
        (4, "S, t u v w! a b c d e f"),
    ]
    docs = create_docs_df(spark, [*rows, rows[0], (None, "s t u v w")])
    assert sorted_rows(contamination_report(docs, find_leaks(docs, items))) == [
        (1, True, 2, 0, 0.5),
        (2, False, 0, None, 0),
        (3, False, 0, None, 0),
        (4, True, 2, 1, 1),
        (None, True, 1, 1, 1),
    ]
    clean_df = docs.where("doc_id IN (2, 3)")
    assert sorted_rows(drop_contaminated(docs, items)) == sorted_rows(clean_df)


def test_search_normalizes_case_unicode_form_and_typography(spark):
    item = "L'été où José vit la große Straße fini"
    cjk_item = "青い鳥は山の上で何を見たのか"
    variants = [
        item.upper(),
        unicodedata.normalize("NFD", item),
        "«"
        + item.replace("'", "\u2019").replace(" ", "\xa0").replace("fi", "\ufb01")
        + "»",
        item.replace("Stra", "Stra\xad").replace(" ", "\u2014"),
    ]
    docs = documents(
        spark, [*variants, f"昨日{cjk_item}と聞いた", item.replace("é", "e")]
    )
    leaks_df = find_leaks(docs, benchmark(spark, [item, cjk_item]))
    expected = [(doc_id, 0, 1) for doc_id in range(len(variants))] + [
        (len(variants), 1, 1)
    ]
    assert sorted_rows(leaks_df, "doc_id", "item_id", "containment") == expected


def test_invalid_utf8_bytes_act_as_word_separators(spark):
    # The invalid byte is synthetic test data.
    docs = spark.sql("SELECT 1L AS doc_id, 'x' || string(X'FF') || 'a b c d e' AS text")
    assert collect_rows(find_leaks(docs, benchmark(spark, ["a b c d e"]))) == [
        (1, 0, 1, 1)
    ]


def test_finds_leak_with_widely_separated_shingles(spark):
    rng = random.Random(3)
    items = [[f"w{item}x{n}" for n in range(22)] for item in range(60)]
    texts = [
        " ".join(
            f"{' '.join(words[start : start + 5])} {generate_text(rng, 150)}"
            for start in range(0, 18, 2)
        )
        for words in items
    ]
    leaks_df = find_leaks(
        documents(spark, texts), benchmark(spark, map(" ".join, items))
    )
    assert sorted_rows(leaks_df) == [(n, n, 9, 0.5) for n in range(60)]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_drops_rows_by_text_not_id_without_shuffle(spark, capsys):
    clean_rows = [
        (1, "a clean text"),
        (None, "another one"),
        (2, None),
        (3, "long " * 200_000),
    ]
    docs = create_docs_df(
        spark, [*clean_rows, (1, "a b c d e"), (None, "so s t u v w")]
    )
    filtered_df = drop_contaminated(
        docs, benchmark(spark, ["a b c d e", "s t u v w"]), block_chars=1
    )
    assert sorted_rows(filtered_df) == sorted_rows(create_docs_df(spark, clean_rows))
    filtered_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_empty_input_has_no_leaks(spark):
    assert (
        collect_rows(find_leaks(documents(spark, []), benchmark(spark, ["a b"]))) == []
    )
    assert (
        collect_rows(find_leaks(documents(spark, ["a b"]), benchmark(spark, []))) == []
    )
    assert (
        collect_rows(
            find_leaks(documents(spark, [None, ""]), benchmark(spark, ["a b"]))
        )
        == []
    )
