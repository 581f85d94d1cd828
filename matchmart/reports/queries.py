"""Standard reports computed directly from a feed directory, without requiring a refresh."""

from pyspark.sql import DataFrame, SparkSession

from matchmart.operators.aggregates import count_by
from matchmart.operators.joins import keep_with_parent
from matchmart.operators.reshape import drop_if_any_null, unpivot_sides
from matchmart.plans import cleaned
from matchmart.plans.warehouse import filter_to_warehouse_matches
from matchmart.reports import load_counts, subtotals
from matchmart.sources.feeds import open_feeds


def rel_table_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the expected row count of each of the ten normalized tables."""
    return load_counts.count_normalized_rows(open_feeds(spark, feed_dir))
