"""Tests for in-place store maintenance jobs and their idempotency."""

from collections import Counter

import pytest

from tests.compare import assert_matches_sql, assert_rows_equal, rows_of
from tests.samples import create_feed_df, create_df, make_message, make_trip
from tripmill.plans import loading, maintenance, upkeep
from tripmill.queries.upkeep import EXPIRY_DATE, MAINTAIN_AND_REPUBLISH_SQL
from tripmill.schemas import CALENDAR, KEYED_TRIP
from tripmill.sources.store import (
    ARCHIVE,
    BY_CITY,
    lookup_trips,
    open_store,
    read_store,
    write_store,
)
from tripmill.sources.tables import read_input
from tripmill.sources.tableset import TableSet


@pytest.fixture
def trips(spark, awkward_dir, target):
    """Write the edge-case trips to the store at `target` and return them."""
    df = read_input(spark, awkward_dir, "trips")
    write_store(df, target)
    return df


def stored(spark, target: str):
    return read_store(spark, target).select(KEYED_TRIP.names)


def run_in_place(job, spark, target: str, *args):
    tables = open_store(spark, target)
    return job(tables, lookup_trips(tables), *args)


def test_rewrite_fails_after_concurrent_append(spark, target):
    tables = write_store(create_df(spark, [make_trip(0)]), target)
    trips = lookup_trips(tables)
    loading.append_increments(
        open_store(spark, target),
        {"meanwhile": create_feed_df(spark, [make_message(1)])},
    )
    with pytest.raises(FileExistsError):
        upkeep.repair_calendar(tables, trips)
    assert stored(spark, target).count() == 2


@pytest.mark.usefixtures("either_size")
def test_deduplication_accounts_for_all_rows_and_is_idempotent(spark, trips, target):
    run_in_place(upkeep.compact_duplicates, spark, target)
    rerun_report = run_in_place(upkeep.compact_duplicates, spark, target)
    assert rows_of(rerun_report.select("copies", "conflicting").distinct()) == [
        (1, False)
    ]

    removed_df = TableSet(spark, target).read(upkeep.REMOVED_DUPLICATES)
    assert_rows_equal(
        stored(spark, target).union(removed_df.drop("replaced_by")), trips
    )
    retained_keys = set(rows_of(stored(spark, target).select("trip_id", "_id")))
    assert (
        set()
        < set(rows_of(removed_df.select("trip_id", "replaced_by")))
        <= retained_keys
    )


def test_calendar_repair_preserves_other_columns_and_is_idempotent(
    spark, trips, target
):
    assert not run_in_place(upkeep.repair_calendar, spark, target).isEmpty()
    assert run_in_place(upkeep.repair_calendar, spark, target).isEmpty()
    assert_rows_equal(
        stored(spark, target).drop(*CALENDAR.names), trips.drop(*CALENDAR.names)
    )
    assert_rows_equal(
        stored(spark, target).filter("timestamp IS NULL"),
        trips.filter("timestamp IS NULL"),
    )


def test_standardizes_only_spelling_variants_of_served_cities(
    spark, awkward_dir, trips, target
):
    run_in_place(
        upkeep.standardize_cities,
        spark,
        target,
        read_input(spark, awkward_dir, "service_zones"),
    )
    canonical_names = {"ORVELUNE": "Orvelune", " élan ": "ÉLAN", "E\u0301lan": "ÉLAN"}
    original_rows = rows_of(trips.select("_id", "city"))
    assert set(canonical_names) < {city for _, city in original_rows}
    expected = [(key, canonical_names.get(city, city)) for key, city in original_rows]
    assert_rows_equal(stored(spark, target).select("_id", "city"), expected)
    assert_rows_equal(stored(spark, target).drop("city"), trips.drop("city"))


@pytest.mark.parametrize("after", [False, True])
def test_interrupted_expiry_does_not_lose_or_duplicate_rows(
    spark, trips, target, stopped_at_commit, after
):
    def read_store_and_archive():
        return stored(spark, target).union(
            TableSet(spark, target).read(ARCHIVE).select(KEYED_TRIP.names)
        )

    with stopped_at_commit(after=after):
        upkeep.expire_trips(TableSet(spark, target), "2024-07-29")
    assert_rows_equal(read_store_and_archive(), trips)
    for _ in range(2):
        upkeep.expire_trips(TableSet(spark, target), "2024-07-29")
    assert_rows_equal(read_store_and_archive(), trips)
    assert TableSet(spark, target).version == 2
    assert rows_of(stored(spark, target).selectExpr("string(min(timestamp))")) == [
        ("2023-07-30 00:00:00",)
    ]


def test_consolidation_merges_files_and_preserves_rows_and_load_progress(spark, target):
    tables = write_store(create_df(spark, [make_trip(0)]), target)
    increments = {
        f"increment {i}": create_feed_df(spark, [make_message(i)]) for i in (1, 2)
    }
    loading.append_increments(tables, increments)
    original_rows = Counter(rows_of(read_store(spark, target)))
    upkeep.consolidate(tables, BY_CITY)
    assert len(read_store(spark, target).inputFiles()) == 1
    assert Counter(rows_of(read_store(spark, target, city="Paris"))) == original_rows
    version = tables.version
    loading.append_increments(tables, increments)
    assert tables.version == version


def test_consolidation_skips_unfragmented_partitions(spark, target):
    tables = write_store(
        create_df(spark, [make_trip(0), make_trip(9, timestamp="2024-01-01")]), target
    )
    loading.append_increments(
        tables, {"monday": create_feed_df(spark, [make_message(1)])}
    )
    january_files = read_store(spark, target, date="2024-01-01").inputFiles()
    original_rows = rows_of(read_store(spark, target))
    upkeep.consolidate(tables)
    assert read_store(spark, target, date="2024-01-01").inputFiles() == january_files
    assert len(read_store(spark, target).inputFiles()) == 2
    assert_rows_equal(read_store(spark, target), original_rows)


def test_rewrite_preserves_partition_layout(spark, target):
    write_store(create_df(spark, [make_trip(0, hour=3)]), target, BY_CITY)
    run_in_place(upkeep.repair_calendar, spark, target)
    run_in_place(upkeep.compact_duplicates, spark, target)
    assert TableSet(spark, target).layout_name("trips") == BY_CITY.name


def test_deduplication_accounts_for_redeliveries_with_same_key(spark, target):
    loading.full_reload(
        create_feed_df(
            spark,
            [make_message(1)] * 2
            + [make_message(2, trip_id="t1")] * 3
            + [make_message(3)],
        ),
        target,
    )
    run_in_place(upkeep.compact_duplicates, spark, target)
    assert_rows_equal(read_store(spark, target).select("message_id"), [(2,), (3,)])
    assert TableSet(spark, target).read(upkeep.REMOVED_DUPLICATES).count() == 4


def test_interrupted_maintenance_recovers_on_rerun(
    spark, awkward_dir, trips, target, tmp_path, stopped_at_commit
):
    args = (
        read_input(spark, awkward_dir, "service_zones"),
        EXPIRY_DATE,
        str(tmp_path / "results"),
    )
    for after in (False, True):
        with stopped_at_commit(after=after):
            maintenance.run_maintenance(open_store(spark, target), *args)
    maintenance.run_maintenance(open_store(spark, target), *args)
    report = maintenance.build_maintenance_report(open_store(spark, target), args[-1])
    assert_matches_sql(report, MAINTAIN_AND_REPUBLISH_SQL, awkward_dir)
