"""Helpers for selecting corpus text and filtering documents by id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.sources.scratch import materialize_with_metrics

MAX_BROADCAST_IDS = 1_000_000

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_hash() -> Column:
    """Return a hash of :func:`text_or_empty`, used to distinguish rows that share an id."""
    return F.xxhash64(text_or_empty())


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` as a long, :func:`text_or_empty` as ``text``, and any ``extra_cols``."""
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Several copies of each batch are held outside the JVM heap, and Spark's default suits short rows.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def fold_id(n_folds: int) -> Column:
    """Hash ``doc_id`` to a deterministic fold in ``[0, n_folds)``, for holdout splits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def semi_join_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``, using null-safe equality.

    If ``ids`` has a ``text_hash`` column (see :func:`text_hash`), it is also part of the join key.
    """
    return _join_on_ids(docs, ids, "left_semi")


def anti_join_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents that :func:`semi_join_documents` excludes."""
    return _join_on_ids(docs, ids, "left_anti")


def broadcast_if_small(df: DataFrame, id_count_expr: str = "count(*)") -> DataFrame:
    """Materialize a join input and add a broadcast hint if its id count is within the limit.

    Broadcasting avoids shuffling the texts or shingles on the other side of the join. Without it,
    both sides are shuffled.
    """
    df, metrics = materialize_with_metrics(df, n_ids=f"coalesce({id_count_expr}, 0)")
    return F.broadcast(df) if metrics["n_ids"] <= MAX_BROADCAST_IDS else df


def _join_on_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    join_keys = {"doc_id": docs["doc_id"], "text_hash": text_hash()}
    ids = broadcast_if_small(
        ids.select(*(name for name in join_keys if name in ids.columns))
    )
    return docs.join(
        ids, [join_keys[name].eqNullSafe(ids[name]) for name in ids.columns], how
    )
