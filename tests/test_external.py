"""Test external stores, using file-based tables in place of the databases and a mock MongoDB client."""

import sys
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count_distinct
from pyspark.sql.types import TimestampType

from tests.compare import assert_rows_equal, rows_of
from tests.samples import (
    create_arrow_table,
    create_feed_df,
    create_df,
    make_message,
    make_trip,
)
from tripmill.operators.trips import with_calendar
from tripmill.plans.external import load_external, read_external_trips
from tripmill.schemas import HOUR_COUNTS, KEYED_TRIP, TRIP, ZONE_COUNTS, with_types
from tripmill.sources.external import ExternalTable
from tripmill.sources.tables import read_input

# Fake host and password, used only for testing.
URI = "mongodb://loader:not-a-real-password@db.example"


def test_load_external_is_idempotent(spark, awkward_dir, target):
    feed_df = read_input(spark, awkward_dir, "trip_feed")
    trips_table, hour_table, zone_table = (
        ExternalTable("json", {"path": f"{target}/{name}"}) for name in "abc"
    )
    load_external(feed_df, trips_table, hour_table, zone_table)
    stored_df = load_external(feed_df, trips_table, hour_table, zone_table)

    assert_rows_equal(
        stored_df.select(TRIP.names), with_calendar(feed_df).select(TRIP.names)
    )
    assert stored_df.agg(count_distinct("_id")).first()[0] == feed_df.count()
    for counts in (
        rows_of(hour_table.read(spark, HOUR_COUNTS)),
        rows_of(zone_table.read(spark, ZONE_COUNTS)),
    ):
        assert sum(row[-1] for row in counts) == feed_df.count()
        assert len({row[:-1] for row in counts}) == len(counts)
        assert not any(value in (None, "") for row in counts for value in row)


def test_city_keys_do_not_collide_with_null_or_empty_placeholders(spark, target):
    cities = [None, "", "(unknown)", "(empty)", "((unknown)"]
    tables = [ExternalTable("json", {"path": f"{target}/{name}"}) for name in "abc"]
    load_external(
        create_feed_df(spark, [make_message(1, city=city) for city in cities]), *tables
    )
    assert len(
        {row.city for row in tables[2].read(spark, ZONE_COUNTS).collect()}
    ) == len(cities)


def test_native_timestamps_preserve_wall_clock_time(spark, tmp_path):
    timestamps = [
        "2024-03-31 02:30:00.001",
        "2023-10-29 01:30",
        "1969-12-31 23:59:59.5",
        None,
    ]
    rows = [
        make_trip(key, timestamp=timestamp) for key, timestamp in enumerate(timestamps)
    ]
    pq.write_table(
        create_arrow_table(rows, with_types(KEYED_TRIP, timestamp=TimestampType())),
        tmp_path / "trips.parquet",
    )
    trips_table = ExternalTable("parquet", {"path": str(tmp_path)})
    assert_rows_equal(
        read_external_trips(spark, trips_table, native_times=True),
        create_df(spark, rows),
    )


def test_table_is_built_from_settings_and_omits_credentials_from_repr(spark, configure):
    assert ExternalTable.from_settings(spark, "trips") is None
    for key, value in {
        "format": "mongodb",
        "connection.uri": URI,
        "database": "d",
        "collection": "c",
    }.items():
        configure(f"spark.tripmill.external.trips.{key}", value)
    table = ExternalTable.from_settings(spark, "trips")
    assert table == ExternalTable.mongodb(URI, "d", "c")
    assert "password" not in repr(table)


def test_index_trips_creates_five_mongodb_indexes(monkeypatch):
    pymongo = MagicMock()
    monkeypatch.setitem(sys.modules, "pymongo", pymongo)
    assert ExternalTable.mongodb(URI, "d", "c").index_trips()
    collection = pymongo.MongoClient.return_value.__enter__.return_value["d"]["c"]
    indexes = [
        [column for column, _ in call.args[0]]
        for call in collection.create_index.call_args_list
    ]
    assert indexes == [["city"], ["date"], ["hour"], ["timestamp"], ["city", "date"]]
    assert not ExternalTable.cassandra("k", "t").index_trips()


def test_missing_pymongo_raises_descriptive_error(monkeypatch):
    monkeypatch.setitem(sys.modules, "pymongo", None)
    with pytest.raises(RuntimeError, match="pymongo"):
        ExternalTable.mongodb(URI, "d", "c").index_trips()
