"""Test the physical plan properties that determine whether a job scales."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest

from matchmart.cli import discover_queries
from matchmart.duckdb_sql import statement
from matchmart.plans import cleaned, dimensions
from matchmart.plans.layers import LAYERS
from matchmart.sources import scratch
from matchmart.sources.feeds import FEED_NAMES, open_feeds
from matchmart.sources.files import StoragePath
from tests.comparing import Answer, assert_same_as_sql, connect_duckdb


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return sorted(sorted(re.findall(r"(\w+):", schema)) for schema in schemas)


def test_unpivots_scan_once_and_never_shuffle(spark, sample_dir, capsys):
    feeds = open_feeds(spark, sample_dir)
    for df in (
        cleaned.veto_steps(cleaned.matches(feeds["picks"])),
        cleaned.economy_rounds(cleaned.economy_maps(feeds["economy"])),
        cleaned.player_lines(cleaned.player_rows(feeds["players"])),
    ):
        plan = get_query_plan(df, capsys)
        assert plan.count("ReadSchema") == 1
        assert "Exchange" not in plan


def count_feed_scans(plan):
    return Counter(re.findall(r"Location: .*/(\w+)\.parquet\]", plan))


def test_refresh_scans_each_feed_once_for_dimensions(spark, sample_dir, capsys):
    feeds = open_feeds(spark, sample_dir)
    assert count_feed_scans(
        get_query_plan(dimensions.dimension_cells(feeds), capsys)
    ) == Counter(FEED_NAMES)
    shared_dimensions = dimensions.build_dimensions(spark, feeds)
    picks_scans = Counter(
        {
            name: count_feed_scans(get_query_plan(build(), capsys))["picks"]
            for layer in LAYERS.values()
            for name, build in layer.from_feeds(feeds, shared_dimensions).items()
        }
    )
    tables_from_picks = [
        "match",
        "match_team",
        "veto_action",
        "fact_match",
        "fact_veto_action",
    ]
    assert picks_scans == Counter(tables_from_picks)


def test_table_counts_reuse_scans(spark, sample_dir, capsys):
    counts_df = discover_queries()["rel_table_counts"](spark, sample_dir)
    counts_df.collect()
    final_plan = get_query_plan(counts_df, capsys).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") <= 11


def test_star_query_joins_match_header_before_exploding_player_rows(
    spark, sample_dir, capsys
):
    plan = get_query_plan(
        discover_queries()["fact_player_map_star"](spark, sample_dir), capsys
    )
    nodes = plan.partition("\n(1) ")[2]
    assert re.search(r"Left keys \[1\]: \[match_id", nodes).start() < nodes.index(
        ") Generate"
    )


@pytest.mark.parametrize("name", ["event_top_players", "lineup_win_rates"])
def test_window_group_limit_applies_before_shuffle(spark, sample_dir, capsys, name):
    plan = get_query_plan(discover_queries()[name](spark, sample_dir), capsys)
    assert re.search(r"row_number\(\), \d, Partial", plan)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "name",
    ["fact_player_map_star", "rel_veto_action", "map_pool_trend", "event_standings"],
)
def test_queries_need_no_broadcast_cross_join_or_python_udf(
    spark, awkward_dir, capsys, name
):
    result_df = discover_queries()[name](spark, awkward_dir)
    assert not re.search(
        "Broadcast|Cartesian|Python", get_query_plan(result_df, capsys)
    )
    assert_same_as_sql(
        Answer.of(result_df), connect_duckdb(awkward_dir), statement(name)
    )


def test_checkpoint_dir_comes_from_cluster_config():
    def make_session(master, checkpoint_dir):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert (
        scratch.get_checkpoint_dir(make_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    assert scratch.get_checkpoint_dir(make_session("local[2]", None))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_session("yarn", None))


def test_rolling_checkpoint_keeps_only_latest_state(spark):
    checkpoint = scratch.RollingCheckpoint(spark)
    first_df, _ = checkpoint.advance(spark.range(3), n_rows="count(*)")
    first_file = StoragePath(spark, first_df.inputFiles()[0])
    assert first_file.exists()
    second_df, metrics = checkpoint.advance(
        first_df.selectExpr("id + 1 AS id"), total="sum(id)"
    )
    assert (second_df.count(), metrics["total"], first_file.exists()) == (3, 6, False)
