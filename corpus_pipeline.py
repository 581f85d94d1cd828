"""From raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
corpus tables. All stages except the last preserve the input columns. Every stage treats null text
as an empty string and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from matchmart.llm.decontamination import drop_contaminated
from matchmart.llm.jaccard_join import drop_near_duplicates
from matchmart.llm.mixing import apply_mix_plan
from matchmart.llm.quality import fit_quality_model, filter_by_quality
from matchmart.llm.queries import export_tokens, standard_mix
from matchmart.session import build_session
from matchmart.sources.scratch import scratch_path
from matchmart.sources.tables import TableFolder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the ``labels`` table. No-op without labels."""
    return filter_by_quality(
        docs, fit_quality_model(docs, TableFolder(spark, sf_dir)["labels"])
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate group (80% Jaccard similarity on five-word shingles).

    Documents with no words are not grouped and are retained. Duplicate rows are kept only once.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. No-op if it is empty."""
    return drop_contaminated(docs, TableFolder(spark, sf_dir)["benchmark"])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to meet its target. Repeated documents keep their id."""
    return apply_mix_plan(standard_mix(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write rows with a non-null id to token files and return the location of each row."""
    return export_tokens(docs, folder)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_ids", write_tokens),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output as Parquet for the next.

    Stage outputs and the ``tokens`` directory are written to ``output_dir``, a new directory. If
    it is omitted, they go to this run's scratch directory and last until the application exits.
    """
    output_tables = TableFolder(spark, output_dir or scratch_path(spark, "corpus"))
    stage_kwargs = {write_tokens: {"folder": f"{output_tables.path}/tokens"}}
    docs = TableFolder(spark, sf_dir)["documents"]
    for name, stage in STAGES:
        output_tables.write(
            name, stage(spark, docs, sf_dir, **stage_kwargs.get(stage, {}))
        )
        docs = output_tables[name]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("sf_dir", metavar="corpus_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.sf_dir, arguments.output_dir)
