"""Test the persisted counter tables."""

import pytest

from tests.compare import assert_rows_equal, rows_of
from tests.samples import (
    to_datetime,
    create_feed_df,
    create_df,
    make_message,
    make_seven_trips,
    make_trip,
)
from tripmill.operators import counters
from tripmill.plans import counting
from tripmill.schemas import COUNTER_LOG, ZONE_COUNTS
from tripmill.sources.store import HOUR_COUNTERS, ZONE_COUNTERS
from tripmill.sources.tableset import TableSet


@pytest.mark.parametrize("after", [False, True])
def test_loads_apply_exactly_once_across_failures_and_retries(
    spark, target, stopped_at_commit, after
):
    initial_counts = [
        {"city": "Paris", "zone": "A", "trip_count": 5},
        {"city": "Closed", "zone": "A", "trip_count": 0},
    ]
    loads = {
        "monday": create_df(spark, [make_trip(1), make_trip(2, city=None)]),
        "tuesday": create_df(spark, [make_trip(3, city=None)]),
    }
    counting.add_counts(
        TableSet(spark, target),
        ZONE_COUNTERS,
        create_df(spark, initial_counts, ZONE_COUNTS),
        "opening",
    )
    with stopped_at_commit(2, after):
        counting.apply_loads(TableSet(spark, target), ZONE_COUNTERS, loads)

    tables = TableSet(spark, target)
    assert_rows_equal(
        tables.read(ZONE_COUNTERS),
        [("Paris", "A", 6), ("Closed", "A", 0), (None, "A", 1 + after)],
    )
    counting.apply_loads(tables, ZONE_COUNTERS, loads)
    assert_rows_equal(
        tables.read(ZONE_COUNTERS),
        [("Paris", "A", 6), ("Closed", "A", 0), (None, "A", 2)],
    )


def test_load_rewrites_only_affected_month_partitions(spark, target):
    tables = TableSet(spark, target)
    counting.apply_loads(
        tables, HOUR_COUNTERS, {"first": create_df(spark, make_seven_trips())}
    )
    february_files = tables.read(HOUR_COUNTERS, [202402]).inputFiles()
    counting.apply_loads(
        tables,
        HOUR_COUNTERS,
        {"second": create_df(spark, [make_trip(8, timestamp="2024-03-03 23:00")])},
    )
    assert (
        february_files
        and tables.read(HOUR_COUNTERS, [202402]).inputFiles() == february_files
    )
    assert ("Paris", "2024-03-03", 23, 2) in rows_of(tables.read(HOUR_COUNTERS))


def test_truncate_clears_only_its_counter_up_to_and_including_its_timestamp(
    spark, target
):
    entries = [
        ("trips_by_zone", "truncate", 1),
        ("trips_by_zone", "truncate", 3),
        ("other", "truncate", 9),
    ]
    entries += [
        (name, "increment", second)
        for name in counters.COUNTER_KEYS
        for second in (2, 3, 4)
    ]
    counter_log = [
        make_trip(
            0,
            zone="A",
            counter_name=name,
            entry_kind=kind,
            logged_at=to_datetime(f"2024-07-29 00:00:0{second}"),
        )
        for name, kind, second in entries
    ]
    tables = TableSet(spark, target)
    counting.restore_from_log(tables, create_df(spark, counter_log, COUNTER_LOG))
    assert rows_of(tables.read(ZONE_COUNTERS)) == [("Paris", "A", 1)]
    assert rows_of(tables.read(HOUR_COUNTERS)) == [("Paris", "2024-07-01", 8, 3)]


def test_reconciliation_corrects_counts_and_is_idempotent(spark, target):
    rows = make_seven_trips()
    tables = TableSet(spark, target)
    trips_df = create_df(spark, rows)
    counting.rebuild(
        tables, create_df(spark, [*rows[:6], rows[0], make_trip(9, city=None)])
    )
    adjustments_df = counting.reconcile_counter_tables(
        tables, counting.read_counters(tables), trips_df
    )
    assert_rows_equal(
        adjustments_df.select("city", "adjustment"),
        [("Paris", -1), ("Bordeaux", 1), (None, -1)] * 2,
    )
    assert_rows_equal(tables.read(HOUR_COUNTERS), counters.city_hour_counts(trips_df))
    assert_rows_equal(tables.read(ZONE_COUNTERS), counters.city_zone_counts(trips_df))
    assert counting.reconcile_counter_tables(
        tables, counting.read_counters(tables), trips_df
    ).isEmpty()


def test_rerun_on_extended_or_trimmed_backlog_counts_each_row_once(
    spark, target, stopped_at_commit
):
    def apply_and_get_count(messages: list[dict]) -> int:
        counting.apply_backlog(
            TableSet(spark, target),
            ZONE_COUNTERS,
            create_feed_df(spark, messages),
            loads=2,
        )
        return TableSet(spark, target).read(ZONE_COUNTERS).first().trip_count

    backlog = [
        make_message(1, "2024-07-01"),
        make_message(2, "2024-07-02"),
        make_message(2, "2024-07-02"),
        make_message(3, "2024-07-09"),
    ]
    with stopped_at_commit(2):
        apply_and_get_count(backlog)
    assert apply_and_get_count(backlog) == apply_and_get_count(backlog) == 4
    backlog += [make_message(4, "2024-07-09"), make_message(0, "2024-07-10")]
    assert apply_and_get_count(backlog) == apply_and_get_count(backlog[3:]) == 6
    with pytest.raises(ValueError, match="1 more rows"):
        apply_and_get_count([*backlog, make_message(5, "2024-07-03")])
