"""Data quality audits that show which feed data a refresh would reject, modify or silently drop."""

from pyspark.sql import DataFrame, SparkSession

from matchmart.plans.dimensions import team_names
from matchmart.quality import aliases, cell_audits, key_audits, reconciliation
from matchmart.sources.feeds import open_feeds


def check_repeated_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return duplicate feed keys, whether their rows are identical or conflicting."""
    return key_audits.find_duplicate_keys(open_feeds(spark, feed_dir))


def check_player_identities(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return player ids with multiple names or countries."""
    return key_audits.find_player_identity_conflicts(
        open_feeds(spark, feed_dir)["players"]
    )


def check_orphans(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count feed rows with no parent match or played map."""
    return key_audits.find_orphans(open_feeds(spark, feed_dir))


def layer_row_losses(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count the feed rows that each layer drops because their match is excluded."""
    return key_audits.count_dropped_rows_by_layer(open_feeds(spark, feed_dir))


def check_required_values(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count missing or invalid values in each required feed column."""
    return cell_audits.audit_required_values(open_feeds(spark, feed_dir))


def check_slot_labels(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count the winner and starting-side labels that resolve to a team slot."""
    return cell_audits.audit_slot_labels(open_feeds(spark, feed_dir))


def numeric_cleaning_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Summarize how the cleaning rules affect the values in each numeric column."""
    return cell_audits.audit_numeric_cleaning(open_feeds(spark, feed_dir))


def economy_coverage(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the fraction of each event's played maps covered by the economy feed."""
    return reconciliation.compute_economy_coverage(open_feeds(spark, feed_dir))


def check_team_order(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return matches whose teams or team order differ between picks and results."""
    return reconciliation.find_team_order_mismatches(open_feeds(spark, feed_dir))


def check_rounds_against_scores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return played maps whose round win counts differ from the reported scores."""
    return reconciliation.reconcile_rounds_with_scores(open_feeds(spark, feed_dir))


def team_name_variants(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return pairs of team names that differ only in case, padding, Unicode form or one typo."""
    return aliases.find_name_variants(team_names(open_feeds(spark, feed_dir)))


def merge_team_aliases(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Map each team name to its canonical name."""
    return aliases.resolve_aliases(open_feeds(spark, feed_dir))


def team_lineages(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Resolve aliases as in :func:`merge_team_aliases`, also using the later ``team_sheets``."""
    feeds = open_feeds(spark, feed_dir)
    return aliases.resolve_aliases(feeds, feeds["team_sheets"])
