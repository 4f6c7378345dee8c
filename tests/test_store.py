"""Tests for table sets, the trip store built on them, and JSON Lines exports."""

import json
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, floor

from tests.compare import assert_rows_equal, rows_of
from tests.samples import create_df, make_seven_trips
from tripmill.operators.trips import filter_trips
from tripmill.schemas import KEYED_TRIP, LONG, TRIP, build_schema
from tripmill.sources import exchange, store, tableset
from tripmill.sources.tables import read_input
from tripmill.sources.tableset import Layout, Table, TableSet

UNPARTITIONED_TABLE = Table("plain", build_schema(id=LONG))
PARTITIONED_TABLE = Table(
    "parted",
    build_schema(id=LONG),
    layout=Layout("tens", lambda: floor(col("id") / 10)),
)


def ids(
    tables: TableSet, table: Table, partitions: list[int] | None = None
) -> list[int]:
    return sorted(value for (value,) in rows_of(tables.read(table, partitions)))


def test_changes_become_visible_atomically_on_commit(spark, target):
    tables = TableSet(spark, target)
    with tables.transaction("first"):
        tables.append(UNPARTITIONED_TABLE, spark.range(2))
        tables.append(PARTITIONED_TABLE, spark.range(-1, 1))
        assert ids(tables, UNPARTITIONED_TABLE) == [0, 1]
        assert ids(TableSet(spark, target), UNPARTITIONED_TABLE) == []
    reader = TableSet(spark, target)
    assert (
        ids(reader, UNPARTITIONED_TABLE),
        ids(reader, PARTITIONED_TABLE),
        ids(reader, PARTITIONED_TABLE, [-1]),
    ) == ([0, 1], [-1, 0], [-1])
    assert (
        reader.has("first")
        and not reader.has("first", batch=1)
        and not reader.has("second")
    )


def test_failed_transaction_rolls_back(spark, target):
    tables = TableSet(spark, target)
    with tables.transaction():
        tables.append(UNPARTITIONED_TABLE, spark.range(2))
    with pytest.raises(KeyError), tables.transaction("failed"):
        tables.replace(UNPARTITIONED_TABLE, spark.range(9))
        raise KeyError
    assert (
        ids(tables, UNPARTITIONED_TABLE)
        == ids(TableSet(spark, target), UNPARTITIONED_TABLE)
        == [0, 1]
    )
    assert not tables.has("failed")
    assert len(tables.unused_folders()) == 1


def test_partition_overwrite_preserves_files_in_other_partitions(spark, target):
    tables = TableSet(spark, target)
    with tables.transaction():
        tables.append(PARTITIONED_TABLE, spark.range(8, 22))
    original_files = tables.read(PARTITIONED_TABLE, [0]).inputFiles()
    with tables.transaction():
        tables.replace(PARTITIONED_TABLE, spark.range(15, 16), parts=[1, 2])
    assert ids(tables, PARTITIONED_TABLE) == [8, 9, 15]
    assert tables.read(PARTITIONED_TABLE, [0]).inputFiles() == original_files
    assert [Path(folder).name for folder in tables.unused_folders()] == [
        "tens=1",
        "tens=2",
    ]


def test_null_partition_values_get_separate_partition(spark, target):
    tables = TableSet(spark, target)
    null_id_df = spark.sql("SELECT bigint(NULL) AS id")
    with tables.transaction():
        tables.append(PARTITIONED_TABLE, null_id_df)
        tables.append(PARTITIONED_TABLE, spark.range(1))
    assert rows_of(
        tables.read(PARTITIONED_TABLE, PARTITIONED_TABLE.layout.parts_of(null_id_df))
    ) == [(None,)]


def test_compaction_merges_only_small_folders(spark, target, monkeypatch):
    monkeypatch.setattr(tableset, "SMALL_FOLDER_BYTES", 10_000)
    tables = TableSet(spark, target)
    with tables.transaction():
        tables.append(UNPARTITIONED_TABLE, spark.range(4, 20_000))
        large_folder_files = set(tables.read(UNPARTITIONED_TABLE).inputFiles())
        tables.append(UNPARTITIONED_TABLE, spark.range(0, 2))
        tables.append(UNPARTITIONED_TABLE, spark.range(2, 4))
        tables.merge_small_folders(UNPARTITIONED_TABLE)
    assert ids(tables, UNPARTITIONED_TABLE) == list(range(20_000))
    assert (
        len(large_folder_files ^ set(tables.read(UNPARTITIONED_TABLE).inputFiles()))
        == 1
    )


def test_concurrent_write_conflict_rejects_later_commit(spark, target):
    slow_writer = TableSet(spark, target)
    fast_writer = TableSet(spark, target)
    with pytest.raises(FileExistsError), slow_writer.transaction(
        "slow"
    ), fast_writer.transaction("quick"):
        pass
    assert slow_writer.has("quick") and not slow_writer.has("slow")


def test_table_set_opens_at_latest_commit(spark, target):
    tables = TableSet(spark, target)
    for version in range(1, 20):
        with tables.transaction():
            pass
        assert TableSet(spark, target).version == version


def test_snapshot_remains_readable_after_twenty_commits(spark, target):
    tables, snapshots = TableSet(spark, target), []
    for row_count in range(1, 22):
        with tables.transaction():
            tables.replace(UNPARTITIONED_TABLE, spark.range(row_count, numPartitions=1))
        snapshots.append(tables.read(UNPARTITIONED_TABLE))
    assert snapshots[0].count() == 1
    assert len(tables.unused_folders()) == 20
    assert tables.unused_folders(for_seconds=3600) == []


def test_commit_records_each_write_once_regardless_of_partition_count(spark, target):
    def read_committed_writes() -> list[list[str]]:
        latest_commit = max(Path(target, "_commits").iterdir())
        return list(
            json.loads(latest_commit.read_text())["writes"][
                PARTITIONED_TABLE.name
            ].values()
        )

    tables = TableSet(spark, target)
    for _ in range(2):
        with tables.transaction():
            tables.append(PARTITIONED_TABLE, spark.range(50))
    assert read_committed_writes() == [[], []]
    with tables.transaction():
        tables.replace(PARTITIONED_TABLE, spark.range(1), parts=range(5))
    assert read_committed_writes() == [[]]


@pytest.mark.parametrize("layout", store.LAYOUTS)
def test_store_lookup_matches_equivalent_filter(spark, awkward_dir, target, layout):
    trips = read_input(spark, awkward_dir, "trips")
    store.write_store(create_df(spark, make_seven_trips()), target)
    store.write_store(trips, target, store.LAYOUTS[layout])
    lookups = [
        (None, None),
        ("Orvelune", "2024-05-18"),
        ("a/b=c", ""),
        ("😀", None),
        ("Nowhere", None),
    ]
    lookups += [
        ("", date)
        for date in (
            "2024-05-18",
            "2024-5-18",
            "2024-02-30",
            "18/05/2024",
            "1969-12-31",
        )
    ]
    for city, date in lookups:
        actual_df = store.read_store(spark, target, city, date).select(KEYED_TRIP.names)
        assert_rows_equal(actual_df, filter_trips(trips, city, date))


@pytest.mark.parametrize(
    ("layout", "lookup", "rows_in_files"),
    [
        ("day", {"date": "2024-02-29"}, 2),
        ("month", {"date": "2024-02-29"}, 4),
        ("city_bucket", {"city": "Lyon"}, 2),
    ],
)
def test_store_lookup_prunes_partitions(spark, target, layout, lookup, rows_in_files):
    store.write_store(
        create_df(spark, make_seven_trips()), target, store.LAYOUTS[layout]
    )
    input_files = store.read_store(spark, target, **lookup).inputFiles()
    assert spark.read.parquet(*input_files).count() == rows_in_files


def test_reading_missing_store_raises(spark, target):
    with pytest.raises(FileNotFoundError):
        store.read_store(spark, target)


@pytest.mark.parametrize("file_format", exchange.FORMATS)
def test_export_overwrites_previous_export_and_round_trips(
    spark, awkward_dir, target, file_format
):
    trips = read_input(spark, awkward_dir, "trips")
    exchange.write_trips(create_df(spark, make_seven_trips()), target)
    exchange.write_trips(trips, target, file_format)
    actual = rows_of(exchange.read_trips(spark, target, file_format))
    expected = rows_of(trips.select(TRIP.names))
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_reading_export_with_malformed_record_raises(spark, target):
    exchange.write_trips(create_df(spark, make_seven_trips()), target)
    # Simulate a truncated JSON record.
    Path(target, "trips", "more.json").write_text('{"trip_id": "t8", "cit')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        exchange.read_trips(spark, target).collect()


def test_export_cannot_overwrite_store(spark, target):
    store.write_store(create_df(spark, make_seven_trips()), target)
    with pytest.raises(ValueError, match="holds a store"):
        exchange.write_trips(store.read_store(spark, target), target)
    assert store.read_store(spark, target).count() == 7
