"""Corpus queries over a directory of ``documents``, ``labels`` and ``benchmark`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm import decontamination, mixing, quality, token_files
from matchmart.llm.documents import fold_id
from matchmart.llm.jaccard_join import cluster_near_duplicates
from matchmart.llm.language_model import score_documents
from matchmart.llm.licenses import scan_licenses
from matchmart.llm.personal_data import find_personal_data, format_spans
from matchmart.llm.personal_data_rules import VALIDATED_KINDS
from matchmart.sources.scratch import scratch_path
from matchmart.sources.tables import TableFolder

SOURCE_WEIGHT_CYCLE = (3, 1, 2)
MIX_SHARE = 1.5
MAX_REPEATS = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(TableFolder(spark, corpus_dir)["documents"])


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items."""
    corpus = TableFolder(spark, corpus_dir)
    leaks = decontamination.find_leaks(corpus["documents"], corpus["benchmark"])
    return decontamination.contamination_report(corpus["documents"], leaks)


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    return standard_mix(TableFolder(spark, corpus_dir)["documents"]).selectExpr(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of five folds from training."""
    corpus = TableFolder(spark, corpus_dir)
    held_out = fold_id(5) == 0
    model = quality.fit_quality_model(
        corpus["documents"], corpus["labels"].where(~held_out)
    )
    predicted = (F.col("score") >= quality.MIN_SCORE).cast("int")
    return quality.score_quality(corpus["documents"], model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's likelihood under a model trained with one of seven folds held out."""
    return score_documents(TableFolder(spark, corpus_dir)["documents"], fold_id(7) != 2)


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster documents using an 85% Jaccard similarity threshold on four-word shingles."""
    return cluster_near_duplicates(
        TableFolder(spark, corpus_dir)["documents"], width=4, percent=85
    )


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return counts and a digest of each document's validated PII spans, plus all spans as text."""
    detected = find_personal_data(TableFolder(spark, corpus_dir)["documents"])
    detected = detected.withColumn(
        "checked", F.filter("spans", lambda span: span["checked"])
    )

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("checked", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    return detected.select(
        "doc_id",
        *map(count_spans, VALIDATED_KINDS),
        F.sha2(format_spans(F.col("checked")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def token_file_receipts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the corpus as token files, then read them back and checksum each document's token ids."""
    return export_tokens(TableFolder(spark, corpus_dir)["documents"])


def standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix targeting 150% of the corpus word count, using each document at most twice."""
    weights = mixing.assign_round_robin_weights(docs, SOURCE_WEIGHT_CYCLE)
    return mixing.plan_mix(docs, weights, MIX_SHARE, MAX_REPEATS)


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files with the standard tokenizer and return per-document checksums.

    ``output_dir`` defaults to a path in this run's scratch directory, and ``tokenizer_dir``
    defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    output_dir = output_dir or scratch_path(docs.sparkSession, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_files.write_token_files(docs, output_dir, tokenizer_path, END_ID)
    return token_files.token_digests(docs.sparkSession, output_dir)
