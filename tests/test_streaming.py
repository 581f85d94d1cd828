"""Test that streaming tables match batch results regardless of batching, crashes and restarts."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from matchmart.duckdb_sql import statement
from matchmart.streaming import live_tables, queries
from matchmart.streaming.arrivals import read_feed_stream
from matchmart.streaming.sinks import AppendTable
from tests import made_up
from tests.comparing import Answer

STREAMS = {
    "economy_round_values": (queries.stream_economy_rounds, ["economy"]),
    "team_win_rates": (queries.stream_team_win_rates, ["results"]),
    "match_results": (queries.stream_match_results, ["results", "picks"]),
    "latest_deliveries": (queries.stream_latest_results, ["results_late"]),
    "weekly_vetoes": (queries.stream_weekly_vetoes, ["picks"]),
    "player_totals": (queries.stream_player_totals, ["players"]),
}
N_DELIVERIES = 3


def deliver_and_restart(spark, folder, query, streamed):
    feeds = made_up.generate_dirty_feeds(seed=1)
    if "picks" not in streamed:
        made_up.write_file(folder / "picks.parquet", "picks", feeds["picks"])
    for batch_id in range(N_DELIVERIES):
        for feed in streamed:
            rows = feeds[feed][batch_id::N_DELIVERIES]
            made_up.write_file(
                folder / f"{feed}.parquet" / f"{batch_id}.parquet", feed, rows
            )
        result_df = query(spark, str(folder), str(folder / "live"))
        if batch_id == 1:
            # Simulate a crash between writing and committing the batch so that it is replayed.
            for filename in ("1", ".1.crc", "1.crc", ".1.crc.crc"):
                (folder / "live" / "checkpoint" / "commits" / filename).unlink(
                    filename != "1"
                )
    return Answer.of(result_df)


@pytest.fixture(scope="module")
def final_tables(spark, tmp_path_factory):
    with ThreadPoolExecutor(max_workers=3) as pool:
        yield {
            name: pool.submit(
                deliver_and_restart, spark, tmp_path_factory.mktemp(name), *stream
            )
            for name, stream in STREAMS.items()
        }


def test_running_stream_updates_table_after_each_batch(spark, tmp_path):
    (tmp_path / "picks.parquet").mkdir()
    picks_df = read_feed_stream(spark, str(tmp_path), "picks")
    table = live_tables.weekly_vetoes(picks_df, str(tmp_path / "live"))
    streaming_query = table.start(every="100 milliseconds")
    try:
        assert table.read().isEmpty()
        for batch_no in (1, 2):
            made_up.write_file(
                tmp_path / "next", "picks", made_up.make_example_feeds()["picks"]
            )
            (tmp_path / "next").rename(
                tmp_path / "picks.parquet" / f"{batch_no}.parquet"
            )
            streaming_query.processAllAvailable()
            assert table.read().where("map_name = 'Edge'").first().deciders == batch_no
    finally:
        streaming_query.stop()


def test_skewed_match_in_single_row_files_uses_all_stored_salt_buckets(spark, tmp_path):
    feeds = made_up.make_example_feeds()
    location = str(tmp_path / "live")
    made_up.write_file(tmp_path / "picks.parquet", "picks", feeds["picks"])
    for file_no in range(80):
        path = tmp_path / "results.parquet" / f"{file_no}.parquet"
        made_up.write_file(path, "results", feeds["results"][:1])
    salted_df = live_tables.salt_results(
        read_feed_stream(spark, str(tmp_path), "results"), 5
    )
    buckets_df = (
        AppendTable(salted_df, str(tmp_path / "dealt"))
        .catch_up()
        .select("lane")
        .distinct()
    )
    assert buckets_df.count() == 5

    assert (
        queries.stream_match_results(spark, str(tmp_path), location, lanes=5).count()
        == 80
    )
    made_up.write_file(
        path.with_name("more.parquet"), "results", feeds["results"][:1] * 40
    )
    assert queries.stream_match_results(spark, str(tmp_path), location).count() == 120
    with pytest.raises(ValueError, match="5 lanes"):
        queries.stream_match_results(spark, str(tmp_path), location, lanes=6)
