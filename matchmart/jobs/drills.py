"""Recovery drills that verify, on real storage, that a failed refresh does not affect readers."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from matchmart.jobs.refresh import refresh_layer
from matchmart.jobs.stored_layers import open_layer
from matchmart.plans.layers import Layer
from matchmart.reports.published import table_counts
from matchmart.sources.tables import create_small_dataframe
from matchmart.sources.versions import NotPublished


class _SimulatedFailure(Exception):
    """Raised to abort a refresh deliberately."""


def _count_visible_rows(
    spark: SparkSession, layer: Layer, output_dir: str
) -> dict[str, int]:
    """Return the row count of each table in the layer's currently published version."""
    try:
        return dict(table_counts(open_layer(spark, output_dir, layer.name)).collect())
    except NotPublished:
        return {}


def simulate_second_refresh(
    spark: SparkSession,
    layer: Layer,
    valid_dir: str,
    candidate_dir: str,
    output_dir: str,
) -> DataFrame:
    """Publish from valid feeds, refresh from candidate feeds, and report row counts per step."""
    refresh_layer(spark, layer, valid_dir, output_dir).require_published()
    before = _count_visible_rows(spark, layer, output_dir)
    attempt = refresh_layer(spark, layer, candidate_dir, output_dir)
    after = _count_visible_rows(spark, layer, output_dir)
    return create_small_dataframe(
        spark,
        [
            (t, before[t], attempt.n_rows[t], attempt.published, after[t])
            for t in layer.tables
        ],
        "table_name string, rows_before bigint, rows_attempted bigint, replaced boolean, "
        "rows_after bigint",
    )


def simulate_restart(
    spark: SparkSession, layer: Layer, valid_dir: str, output_dir: str
) -> DataFrame:
    """Abort a refresh after it writes a table, rerun it, and report what was visible to readers."""

    def inject_failure(table: str) -> None:
        raise _SimulatedFailure(f"after {table}")

    with suppress(_SimulatedFailure):
        refresh_layer(spark, layer, valid_dir, output_dir, on_written=inject_failure)
    after_failure = _count_visible_rows(spark, layer, output_dir)
    refresh_layer(spark, layer, valid_dir, output_dir).require_published()
    after_restart = _count_visible_rows(spark, layer, output_dir)
    return create_small_dataframe(
        spark,
        [
            (table, table in after_failure, after_restart[table])
            for table in layer.tables
        ],
        "table_name string, visible_after_stop boolean, n_rows bigint",
    )
