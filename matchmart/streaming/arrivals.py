"""Streaming Parquet file sources for the feeds."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from matchmart.sources.feeds import FEED_SCHEMAS, with_standard_names
from matchmart.sources.files import StoragePath
from matchmart.sources.tables import SUFFIX

SCHEMAS = {
    feed: ", ".join(f"{column} string" for column in FEED_SCHEMAS[feed])
    for feed in FEED_SCHEMAS
}
SCHEMAS["results_late"] = (
    f"delivery_id bigint, received_at timestamp_ltz, {SCHEMAS['results']}"
)


def read_feed_stream(
    spark: SparkSession, feed_dir: str, feed: str, max_batch_bytes: int = 16 << 30
) -> DataFrame:
    """Stream ``<feed>.parquet``, either a single file or a directory that new files are moved into.

    ``max_batch_bytes`` splits a backlog into micro-batches, which bounds the input of any task.
    The added ``origin`` column is a hash of the row's source file path and row index.
    """
    path = f"{feed_dir}/{feed}{SUFFIX}"
    # Column names vary by export, so infer the schema if there are files and use the default if not.
    has_files = any(
        not name.startswith(("_", ".")) for name in StoragePath(spark, path).names()
    )
    schema = spark.read.parquet(path).schema if has_files else SCHEMAS[feed]
    # The file source rejects a plain path to a single file, but accepts a glob that matches it.
    pattern = f"{feed_dir}/{{{feed}{SUFFIX}}}"
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    origin_expr = "xxhash64(_metadata.file_path, _metadata.row_index) AS origin"
    return with_standard_names(reader.parquet(pattern).selectExpr("*", origin_expr))


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows from the stream, across all micro-batches and restarts.

    Spark's streaming deduplication shuffles every row, so a heavily duplicated row would overload
    one task. To avoid that skew, each Arrow batch is deduplicated map-side first.
    """
    columns = stream.columns

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(columns, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()
