"""Tests for full reloads, incremental appends and upserts into the trip store."""

import pytest

from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    count_scanned_files,
    rows_of,
    count_rows_on_disk,
)
from tests.samples import create_feed_df, create_df, make_message, read_rows, make_trip
from tripmill.operators.joins import BROADCAST_LIMIT_SETTING
from tripmill.plans import counting, loading, upkeep
from tripmill.plans.backlog import split_by_arrival
from tripmill.plans.checks import TotalsMismatchError
from tripmill.queries.loading import APPEND_FEED_INCREMENTS_SQL, UPSERT_TRIPS_SQL
from tripmill.sources.store import (
    BY_DAY,
    REJECTED_TRIPS,
    read_store,
    stored_trips,
    get_trips_table,
    write_store,
)
from tripmill.sources.tables import input_path, read_input
from tripmill.sources.tableset import TableSet
from tripmill.streaming.ingest import ingest_trips
from tripmill.streaming.runner import read_feed_stream


def totals(spark, target: str) -> set[int]:
    tables = TableSet(spark, target)
    return set(counting.validate_totals(tables, stored_trips(tables)).values())


def count_messages_without_trip_id(data_dir: str) -> int:
    return len(
        {
            row["message_id"]
            for row in read_rows(data_dir, "trip_feed")
            if row["trip_id"] is None
        }
    )


def test_full_reload_replaces_all_tables_atomically(spark, target, stopped_at_commit):
    loading.full_reload(
        create_feed_df(
            spark, [make_message(9, city="Earlier", timestamp="2020-01-01")]
        ),
        target,
    )
    feed_df = create_feed_df(
        spark, [make_message(1), make_message(1), make_message(2, timestamp=None)]
    )
    with stopped_at_commit():
        loading.full_reload(feed_df, target)
    assert totals(spark, target) == {1}
    assert rows_of(
        loading.compare_totals_by_city(loading.full_reload(feed_df, target))
    ) == [("Paris", 3, 1, 2, 3, 1, 3)]
    assert totals(spark, target) == {3}


def test_full_reload_does_not_commit_on_totals_mismatch(spark, target, monkeypatch):
    original_zone_counts = loading.city_zone_counts
    monkeypatch.setattr(
        loading, "city_zone_counts", lambda df: original_zone_counts(df.limit(1))
    )
    with pytest.raises(TotalsMismatchError, match="trips_by_zone has 1"):
        loading.full_reload(
            create_feed_df(spark, [make_message(1), make_message(2)]), target
        )
    assert TableSet(spark, target).version == 0


def test_surrogate_keys_sort_in_arrival_order(spark, target):
    feed_df = create_feed_df(
        spark,
        [
            make_message(1, "2024-07-02"),
            make_message(2, "2024-07-01"),
            make_message(16, "2024-07-01"),
        ],
    )
    loading.full_reload(feed_df, target)
    sorted_rows = sorted(rows_of(read_store(spark, target).select("_id", "trip_id")))
    assert [(len(key), trip_id) for key, trip_id in sorted_rows] == [
        (24, "t2"),
        (24, "t16"),
        (24, "t1"),
    ]


@pytest.mark.parametrize(
    "receipts",
    [["2024-03-31 01:00", "2024-03-31 02:30", "2024-03-31 04:00"], ["2024-07-01"] * 2],
)
def test_increments_contain_each_message_once_in_order(spark, receipts):
    feed_df = create_feed_df(
        spark, [make_message(i, received_at) for i, received_at in enumerate(receipts)]
    )
    increments = split_by_arrival(feed_df, 4)
    assert len(increments) == 4
    message_ids = [
        row[0]
        for increment_df in increments.values()
        for row in sorted(rows_of(increment_df))
    ]
    assert message_ids == list(range(len(receipts)))


@pytest.mark.parametrize("after", [False, True])
def test_append_resumes_after_failure_and_skips_duplicates(
    spark, awkward_dir, target, stopped_at_commit, after
):
    feed_df = read_input(spark, awkward_dir, "trip_feed")
    write_store(read_input(spark, awkward_dir, "trips"), target)
    with stopped_at_commit(2, after):
        loading.append_increments(TableSet(spark, target), split_by_arrival(feed_df, 4))

    tables = TableSet(spark, target)
    loading.append_increments(tables, split_by_arrival(feed_df, 4))
    assert (
        loading.append_increments(tables, {"sent again under another name": feed_df})
        == 0
    )
    assert_matches_sql(
        loading.read_feed_sourced_trips(tables), APPEND_FEED_INCREMENTS_SQL, awkward_dir
    )
    assert tables.read(REJECTED_TRIPS).count() == count_messages_without_trip_id(
        awkward_dir
    )


def test_late_trip_is_appended_to_its_date_partition_without_overwriting(spark, target):
    tables = write_store(
        create_df(spark, [make_trip(1, timestamp="2023-01-05 10:00")]), target, BY_DAY
    )
    late_messages = [
        make_message(2, timestamp="2023-01-05 11:00"),
        make_message(1, timestamp="2023-01-06 11:00"),
    ]
    assert (
        loading.append_increments(
            tables, {"late": create_feed_df(spark, late_messages)}
        )
        == 1
    )
    assert sorted(
        rows_of(read_store(spark, target, date="2023-01-05").select("trip_id"))
    ) == [("t1",), ("t2",)]


@pytest.mark.usefixtures("either_size")
def test_upsert_is_idempotent_and_order_independent(
    spark, awkward_dir, target, stopped_at_commit
):
    trips_df = read_input(spark, awkward_dir, "trips")
    feed_df = read_input(spark, awkward_dir, "trip_feed")
    tables = loading.init_deduplicated_store(trips_df, target)
    initial_rows = rows_of(stored_trips(tables))
    with stopped_at_commit():
        loading.upsert_messages(tables, feed_df)
    assert_rows_equal(stored_trips(TableSet(spark, target)), initial_rows)

    later_df = feed_df.filter("received_at >= '2024-05-01'")
    earlier_df = feed_df.filter("received_at < '2024-05-01'")
    for batch_df in (later_df, earlier_df, later_df):
        loading.upsert_messages(tables, batch_df)
    assert_matches_sql(
        loading.read_trips_with_outcome(tables), UPSERT_TRIPS_SQL, awkward_dir
    )
    expected_rejected_count = trips_df.filter(
        "trip_id IS NULL"
    ).count() + count_messages_without_trip_id(awkward_dir)
    assert tables.read(REJECTED_TRIPS).count() == expected_rejected_count


def test_date_correction_moves_trip_without_rewriting_other_partitions(spark, target):
    existing_rows = [
        make_trip(1, timestamp="2024-01-01 10:00"),
        make_trip(2, timestamp="2024-01-03 10:00"),
    ]
    tables = write_store(create_df(spark, existing_rows), target, BY_DAY)
    unaffected_files = read_store(spark, target, date="2024-01-03").inputFiles()
    loading.upsert_messages(
        tables,
        create_feed_df(
            spark, [make_message(1, timestamp="2024-01-02 10:00", city=None)]
        ),
    )
    assert read_store(spark, target, date="2024-01-01").isEmpty()
    assert rows_of(
        read_store(spark, target, date="2024-01-02").select("trip_id", "city")
    ) == [("t1", None)]
    assert read_store(spark, target, date="2024-01-03").inputFiles() == unaffected_files


@pytest.mark.parametrize("job", ["reload", "append", "stream"])
def test_city_and_date_filters_prune_files(spark, awkward_dir, target, job):
    feed_df = read_input(spark, awkward_dir, "trip_feed")
    if job == "reload":
        loading.full_reload(feed_df, target)
    elif job == "append":
        loading.append_all(TableSet(spark, target), feed_df, "all")
    else:
        ingest_trips(
            read_feed_stream(spark, input_path(awkward_dir, "trip_feed")), target
        ).awaitTermination()
    lookups = [(city, date) for city in ("", "Orvelune") for date in ("", "2024-05-18")]
    unfiltered, by_date, by_city, by_both = (
        count_scanned_files(read_store(spark, target, *lookup)) for lookup in lookups
    )
    assert 0 < by_both < min(by_date, by_city) <= max(by_date, by_city) < unfiltered


def test_upsert_deduplicates_trips_written_by_other_jobs(spark, awkward_dir, target):
    tables = write_store(read_input(spark, awkward_dir, "trips"), target)
    loading.upsert_messages(tables, read_input(spark, awkward_dir, "trip_feed"))
    assert_matches_sql(
        loading.read_trips_with_outcome(tables), UPSERT_TRIPS_SQL, awkward_dir
    )

    loading.append_all(
        tables, create_feed_df(spark, [make_message(1, trip_id="twice")] * 2), "repeats"
    )
    loading.upsert_messages(tables, create_feed_df(spark, []))
    assert stored_trips(tables).filter("trip_id = 'twice'").count() == 1


def test_upsert_across_months_does_not_rewrite_unchanged_rows_until_compaction(
    spark, target
):
    existing_rows = [
        make_trip(i, timestamp=f"2023-{i % 12 + 1:02}-05") for i in range(240)
    ]
    tables = write_store(create_df(spark, existing_rows), target)
    loading.upsert_messages(
        tables, create_feed_df(spark, [make_message(i) for i in range(12)])
    )
    loading.append_increments(
        tables, {"new": create_feed_df(spark, [make_message(0), make_message(240)])}
    )
    assert count_rows_on_disk(target) == 240 + 2 * 12 + 1

    upkeep.expire_trips(tables, "2023-02-01", keep_days=0)
    current_rows = rows_of(stored_trips(tables))
    assert len(current_rows) == 241 - 19
    upkeep.consolidate(tables)
    assert_rows_equal(tables.read(get_trips_table(tables)), current_rows)


def test_trip_lookup_filters_store_before_any_shuffle(spark, target, capsys):
    tables = write_store(create_df(spark, [make_trip(i) for i in range(2000)]), target)
    matched_df = loading.lookup_stored_trips(
        tables, create_feed_df(spark, [make_message(i) for i in (5, 1500, 9000)])
    )
    matched_df.explain()
    plan_above_scan, scan, _ = capsys.readouterr().out.partition("FileScan")
    assert scan and "Exchange" not in plan_above_scan
    assert_rows_equal(matched_df.select("trip_id"), [("t5",), ("t1500",)])


@pytest.mark.parametrize("limit", [0, 6400, 1 << 20])
def test_trip_lookup_is_exact_regardless_of_broadcast_threshold(
    spark, target, configure, limit
):
    configure(BROADCAST_LIMIT_SETTING, str(limit))
    configure("spark.sql.autoBroadcastJoinThreshold", str(limit))
    tables = write_store(create_df(spark, [make_trip(i) for i in range(3000)]), target)
    matched_df = loading.lookup_stored_trips(
        tables, create_feed_df(spark, [make_message(i) for i in range(1000)])
    )
    assert_rows_equal(matched_df.select("trip_id"), [(f"t{i}",) for i in range(1000)])
