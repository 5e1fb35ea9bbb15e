import pytest

from sunledger.sources.tables import BatchTable, PartitionedTable
from tests.comparison import assert_same_rows, collect_rows
from tests.stops import list_data_files, stopping_at
from tests.tables import NAN, make_timestamp, make_df

SCHEMA = "ts timestamp, name string, value double"
KEY = ["ts", "name"]
FIRST = make_timestamp("03-01 23:45")
SECOND = make_timestamp("03-02 00:00")
THIRD = make_timestamp("03-03 12:00")
EXISTING_ROWS = [
    (FIRST, "a", 1.0),
    (SECOND, "a", 2.0),
    (SECOND, "b", 3.0),
    (None, None, 4.0),
]


@pytest.fixture
def table(spark, warehouse):
    table = PartitionedTable.by_date(spark, warehouse.table_path("values"), SCHEMA)
    assert collect_rows(table.read()) == []
    table.replace(make_df(spark, SCHEMA, EXISTING_ROWS))
    return table


def test_upsert_rewrites_only_affected_partitions(spark, table):
    unaffected_files = list_data_files(f"{table.path}/reading_date=2024-03-01")
    updates = [(SECOND, "a", 20.0), (THIRD, "c", 5.0), (None, None, 40.0)]
    table.upsert(make_df(spark, SCHEMA, updates), KEY)

    assert_same_rows(table.read(), [(FIRST, "a", 1.0), (SECOND, "b", 3.0), *updates])
    assert (
        unaffected_files
        and list_data_files(f"{table.path}/reading_date=2024-03-01") == unaffected_files
    )


def test_failure_during_partition_swap_loses_no_data(spark, table):
    with stopping_at(PartitionedTable, "replace_partitions"):
        table.upsert(make_df(spark, SCHEMA, [(SECOND, "a", 20.0)]), KEY)
    # Simulate the worst case: the old partition is deleted before its replacement is in place.
    for path in list_data_files(f"{table.path}/reading_date=2024-03-02"):
        path.unlink()

    table.upsert(make_df(spark, SCHEMA, [(FIRST, "a", 10.0)]), KEY)
    assert_same_rows(
        table.read(), [(FIRST, "a", 10.0), (SECOND, "a", 20.0), *EXISTING_ROWS[2:]]
    )


def test_append_new_distinguishes_null_from_nan_and_skips_duplicates(spark, table):
    new_rows = [(FIRST, "a", None), (FIRST, "a", NAN)]
    for _ in range(2):
        table.append_new(
            make_df(spark, SCHEMA, new_rows * 2 + EXISTING_ROWS), table.columns
        )
        assert_same_rows(table.read(), EXISTING_ROWS + new_rows)


def test_replayed_batch_overwrites_its_own_rows(spark, warehouse):
    batch_table = BatchTable(spark, warehouse.table_path("log"), SCHEMA)
    for batch_id, rows in (
        (0, EXISTING_ROWS[:1]),
        (1, EXISTING_ROWS),
        (1, EXISTING_ROWS[1:2]),
        (2, EXISTING_ROWS),
        (2, []),
    ):
        batch_table.write(batch_id, make_df(spark, SCHEMA, rows))
    assert_same_rows(batch_table.read(), EXISTING_ROWS[:2])
    assert batch_table.holds(2) and not batch_table.holds(3)


def test_partition_with_many_small_files_is_compacted(spark, table, monkeypatch):
    monkeypatch.setattr("sunledger.sources.tables.MAX_SMALL_FILES", 2)
    new_rows = [(FIRST, name, 1.0) for name in "xyz"]
    for row in new_rows:
        table.append_new(make_df(spark, SCHEMA, [row]), KEY)
        assert len(list_data_files(f"{table.path}/reading_date=2024-03-01")) <= 2
    assert_same_rows(table.read(), EXISTING_ROWS + new_rows)
