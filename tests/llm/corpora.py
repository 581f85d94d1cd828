"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from matchmart.operators.reshape import derive_columns
from matchmart.sources.tables import create_small_dataframe

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Two words",
    "nul\0byte no\xa0break \u3000 É é İ \U0001f41d\U0001f41d end ",
    "x" * 70_000,
    "x" * 69_999 + "y",
    "again " * 30_000,
]

# Column names the operators use internally, added to inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "score size copies rank doc stratum weight word hash total shingle shingles digest cell host "
    "path features probability grams spans candidates has_digit trains row_id ids rules label v "
    "text_hash root_set stays"
).split()


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def shingle_set(words: list[str], width: int) -> set[tuple[str, ...]]:
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def generate_text(
    rng: random.Random, n_words: int, letters: str = "aeioubdklmnprst"
) -> str:
    """Generate a text of random words, where shorter words repeat more often."""
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "text string"
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, the given columns, and ``CONFLICTING_COLUMNS``."""
    docs = create_small_dataframe(spark, rows, f"doc_id long, {schema}").coalesce(3)
    return derive_columns(
        docs, **dict.fromkeys(set(CONFLICTING_COLUMNS) - set(docs.columns), "'clash'")
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Call :func:`create_docs_df` on the texts, assigning sequential IDs from 0."""
    return create_docs_df(spark, enumerate(texts))


def assert_native_plan(df: DataFrame, capsys) -> None:
    df.explain("formatted")
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
