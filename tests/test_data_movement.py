"""Test the jobs' shuffles, broadcasts and partition sizing for large feeds."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from matchmart.cli import discover_queries
from matchmart.plans.dimensions import build_dimensions
from matchmart.plans.layers import DWH, REL
from matchmart.sources.feeds import FEED_NAMES, open_feeds
from matchmart.sources.files import StoragePath
from matchmart.sources.tables import TableFolder
from tests import made_up
from tests.comparing import sorted_rows


def get_query_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_operator_input_columns(operator, *plans):
    inputs = re.findall(rf"\) {operator}\nInput \[\d+\]: (.*)", "\n".join(plans))
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


@pytest.fixture
def written(monkeypatch):
    """Capture the query plan of each Parquet write, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans[path] = get_query_plan(writer._df)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def large_files(spark):
    """Return a session in which every file exceeds the auto-broadcast threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    return session


def test_refresh_tracks_only_excluded_matches(spark, tmp_path):
    picks = [
        ("1", "Ants", "Bees"),
        ("2", "Ants", " "),
        ("3", "Ants", None),
        ("#3", "Ants", "Bees"),
    ]
    feed_dir = made_up.write_feeds(
        tmp_path,
        picks=made_up.make_rows("match_id team_1 team_2", *picks),
        players=made_up.make_rows("match_id", ("1",), ("4",), ("04",), (None,)),
    )
    dimensions = build_dimensions(spark, open_feeds(spark, feed_dir))
    assert sorted_rows(dimensions.strays) == [(2, True), (4, False)]


def test_dimension_key_lookups_do_not_shuffle(large_files, example_dir):
    feeds = open_feeds(large_files, example_dir)
    dimensions = build_dimensions(large_files, feeds)
    builders = REL.from_feeds(feeds, dimensions) | DWH.from_feeds(feeds, dimensions)
    for name in (
        "player_map",
        "fact_player_map",
        "fact_economy_round",
        "fact_veto_action",
    ):
        assert not get_operator_input_columns(
            "Exchange", get_query_plan(builders[name]())
        )


def test_economy_rows_join_to_results_without_shuffle(large_files, example_dir):
    feeds = open_feeds(large_files, example_dir)
    builders = REL.from_feeds(feeds, build_dimensions(large_files, feeds))
    assert not get_operator_input_columns(
        "Exchange", get_query_plan(builders["economy_round"]())
    )


@pytest.mark.parametrize("name", ["fact_team_map_result", "fact_player_map_star"])
def test_stored_star_schema_does_not_broadcast_match_headers(spark, name):
    def stub_table(table):
        nulls = (
            f"NULL AS {c}"
            for c in DWH.tables[table].columns
            if not c.startswith("match_")
        )
        match_exprs = (
            "id AS match_id",
            "current_date() AS match_date",
            "'Ants' AS match_winner",
        )
        return DWH.tables[table].stored(spark.range(3).selectExpr(*match_exprs, *nulls))

    assert "Broadcast" not in get_query_plan(DWH.from_stored(stub_table)[name]())


@pytest.mark.parametrize(
    "name",
    [
        "own_pick_win_rate",
        "map_winner_forecast",
        "player_stats_cube",
        "veto_pick_forecast",
        "rel_table_counts",
    ],
)
def test_tables_that_scale_with_match_count_are_not_broadcast(
    spark, written, example_dir, name
):
    plan = get_query_plan(discover_queries()[name](spark, example_dir))
    broadcast_columns = get_operator_input_columns(
        "BroadcastExchange", plan, *written.values()
    )
    assert not broadcast_columns & {"match_id", "team_name", "team_1", "team_2"}


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, tmp_path):
    session = spark.newSession()
    folder = TableFolder(session, tmp_path)
    folder.write("tight", session.range(1))
    session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    folder.write("named", session.range(1))
    assert folder["tight"].inputFiles()[0].endswith(".zstd.parquet")
    assert folder["named"].inputFiles()[0].endswith(".snappy.parquet")


def test_shuffle_partition_count_scales_with_feed_size(spark, example_dir, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    cores = spark.sparkContext.defaultParallelism

    def count_shuffle_partitions():
        open_feeds(session, example_dir)
        return session.range(50_000).selectExpr("-id").distinct().rdd.getNumPartitions()

    assert count_shuffle_partitions() <= 2 * cores
    size = sum(
        StoragePath(spark, f"{example_dir}/{feed}.parquet").size()
        for feed in FEED_NAMES
    )
    monkeypatch.setattr("matchmart.session.INPUT_BYTES_PER_TASK", size // (8 * cores))
    assert count_shuffle_partitions() >= 4 * cores


def test_scan_partition_count_scales_with_feed_size(spark, example_dir, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    monkeypatch.setattr("matchmart.session.INPUT_BYTES_PER_TASK", 100)
    players_df = open_feeds(session, example_dir)["players"]
    size = StoragePath(spark, f"{example_dir}/players.parquet").size()
    assert players_df.rdd.getNumPartitions() >= size // 100


def test_alias_merging_aggregates_rosters_once(spark, written, example_dir):
    discover_queries()["merge_team_aliases"](spark, example_dir)
    roster_keys_pattern = r"Keys \[2\]: \[team_name#\d+, player_id#"
    assert (
        sum(bool(re.search(roster_keys_pattern, plan)) for plan in written.values())
        == 1
    )


def test_rating_estimation_only_increases_partition_counts(
    spark, example_dir, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "100000")
    monkeypatch.setattr("matchmart.session.INPUT_BYTES_PER_TASK", 1000)
    discover_queries()["estimate_missing_ratings"](session, example_dir)
    assert (
        int(
            session.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
            )
        )
        > 8
    )
    assert session.conf.get("spark.sql.files.minPartitionNum") == "100000"


@pytest.mark.parametrize(
    ("name", "raw_cell", "key"),
    [
        ("player_stats_cube", "m1_kills", "player_id"),
        ("player_style_clusters", "m1_kills", "stat_value"),
        ("player_stat_outliers", "m1_kills", "stat_value"),
        ("estimate_missing_ratings", "m1_kills", "player_id"),
        ("check_rounds_against_scores", "r1_winner", "map_name"),
    ],
)
def test_large_row_group_is_split_before_aggregation(
    spark, written, tmp_path, monkeypatch, name, raw_cell, key
):
    monkeypatch.setattr("matchmart.sources.scratch.ROWS_PER_PIECE", 10, raising=False)
    ids = [str(n) for n in range(1, 41)]
    columns = "match_id player_id map_1 m1_kills m1_assists m1_deaths m1_kast m1_adr m1_rating"
    player_stats = ("7", "Cave", "20", "3", "15", "70.0", "80.5", "1.1")
    feed_dir = made_up.write_feeds(
        tmp_path,
        picks=made_up.make_rows("match_id date", *((n, "2020-01-05") for n in ids)),
        economy=made_up.make_rows(
            "match_id _map r1_winner", *((n, "Cave", "Ants") for n in ids)
        ),
        players=made_up.make_rows(columns, *((n, *player_stats) for n in ids)),
    )
    final_plan = get_query_plan(discover_queries()[name](spark, feed_dir))
    assert raw_cell not in final_plan
    (cleaned_path,) = (path for path, plan in written.items() if raw_cell in plan)
    assert not re.search(rf"Keys \[\d+\]: .*\b{key}#", written[cleaned_path])
    assert [
        pq.read_metadata(f).num_rows for f in Path(cleaned_path).glob("part-*")
    ] == [10] * 4
