"""Late-arriving data must produce the same tables regardless of order, batching or redelivery."""

import pytest

from matchmart.duckdb_sql import statement
from matchmart.sources.feeds import open_feeds
from matchmart.sources.keyed_tables import KeyedTable, id_ranges
from matchmart.sources.tables import create_small_dataframe
from matchmart.sources.versions import VersionedFolder
from tests.comparing import sorted_rows


@pytest.fixture(scope="module")
def feeds(spark, awkward_dir):
    return open_feeds(spark, awkward_dir)


def split_into_batches(deliveries_df):
    return [
        deliveries_df.where(f"delivery_id % 3 = {remainder}") for remainder in (2, 0, 1)
    ]


def test_upsert_reads_and_compacts_only_affected_partition(spark, tmp_path):
    def make_df(*pairs):
        return create_small_dataframe(spark, pairs, "value int, key int")

    def open_table():
        return KeyedTable(
            spark, str(tmp_path), ["key"], id_ranges("key", 10), max_change_sets=2
        )

    open_table().replace(make_df((0, 1), (0, 1), (0, 2), (0, 2), (0, 15), (0, 25)))
    untouched_files = (
        open_table().read(near=make_df((0, 11), (0, 29), (0, 99))).inputFiles()
    )
    for value, key in [(9, 1), (8, 1), (7, 3), (None, 3), (6, 35)]:
        open_table().upsert(make_df((value, key)))
    assert sorted_rows(open_table().read(near=make_df((0, 4)))) == [
        (0, 2),
        (0, 2),
        (8, 1),
        (None, 3),
    ]
    assert open_table().read().count() == 7
    assert len(untouched_files) == 2 and set(untouched_files) < set(
        open_table().read().inputFiles()
    )
    history = VersionedFolder(spark, str(tmp_path)).history()
    table_names = [name for version in history[1:] for name in version]
    assert table_names == ["changes"] * 3 + ["folded"] + ["changes"] * 2
    assert sorted_rows(history[4]["folded"], "key") == [(1,), (2,), (2,), (3,)]
