"""Consistent sampling across the feeds, for trial runs."""

from pyspark.sql import DataFrame, SparkSession

from matchmart.functions.cells import clean_id
from matchmart.operators.aggregates import aggregate_by
from matchmart.quality.key_audits import rows_per_match
from matchmart.sources.feeds import FEED_NAMES
from matchmart.sources.tables import TableFolder, Tables
from matchmart.sources.versions import VersionedFolder

_SAMPLE_BUCKETS = 1_000_000


def sample_matches(
    spark: SparkSession,
    staging_dir: str,
    output_dir: str,
    fraction: float = 0.1,
    seed: int = 0,
) -> TableFolder:
    """Sample a fraction of the matches and publish all their rows, unchanged, as four feeds.

    Matches are sampled by a hash of their id. This keeps the feeds consistent without a join or
    shuffle, is deterministic across runs, and makes a larger sample a superset of a smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, not {fraction}.")
    match_id = clean_id("match_id")
    bucket = f"pmod(xxhash64({match_id}, {seed}), {_SAMPLE_BUCKETS})"
    is_sampled = (
        f"{bucket} < {round(fraction * _SAMPLE_BUCKETS)} AND {match_id} IS NOT NULL"
    )
    feeds = TableFolder(spark, staging_dir)
    extracts = VersionedFolder(spark, f"{output_dir}/extract")
    draft = extracts.draft()
    draft.write_all({feed: feeds[feed].where(is_sampled) for feed in FEED_NAMES})
    extracts.publish(draft)
    return draft


def count_rows_per_match(feeds: Tables) -> DataFrame:
    """Return one row per match id, with its row count in each feed."""
    counts = {
        f"{feed}_rows": f"sum(if(feed = '{feed}', n_rows, 0))" for feed in FEED_NAMES
    }
    return aggregate_by(rows_per_match(feeds), ["match_id"], **counts)
