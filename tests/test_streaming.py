"""Tests for streaming jobs across micro-batches, failures and restarts."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    rows_of,
    count_rows_on_disk,
)
from tests.samples import (
    create_arrow_table,
    to_datetime,
    create_feed_df,
    create_df,
    make_message,
    read_rows,
)
from tripmill.operators.trips import with_calendar
from tripmill.plans.counting import validate_totals
from tripmill.plans.loading import compare_totals_by_day, full_reload
from tripmill.plans.upkeep import expire_trips
from tripmill.queries import streams
from tripmill.schemas import FEED, SERVICE_ZONES
from tripmill.sources.revisions import read_current_rows
from tripmill.sources.store import HOUR_COUNTERS, ZONE_COUNTERS, stored_trips
from tripmill.sources.tables import input_path, read_input
from tripmill.sources.tableset import TableSet
from tripmill.streaming import board, corrections, counters, ingest, sessions
from tripmill.streaming.runner import read_feed_stream

# These jobs join each micro-batch with the data stored by earlier batches.
JOINING_JOBS = [
    (ingest.drop_redeliveries, ingest.MESSAGES, streams.STREAM_DROP_REDELIVERIES_SQL),
    (
        corrections.keep_corrected_counters,
        corrections.CORRECTED_COUNTERS,
        streams.STREAM_CORRECTED_COUNTERS_SQL,
    ),
    (
        sessions.keep_rider_sessions,
        sessions.SESSIONS,
        streams.STREAM_RIDER_SESSIONS_SQL,
    ),
]
JOBS = [
    (ingest.ingest_trips, None, streams.STREAM_INGEST_SQL),
    (ingest.split_late_trips, ingest.FEED_DELAYS, streams.STREAM_LATE_TRIP_SPLIT_SQL),
    (counters.keep_hour_counters, HOUR_COUNTERS, streams.STREAM_HOUR_COUNTERS_SQL),
    (counters.keep_zone_counters, ZONE_COUNTERS, streams.STREAM_ZONE_COUNTERS_SQL),
    (
        counters.keep_sliding_demand,
        counters.SLIDING_DEMAND,
        streams.STREAM_SLIDING_DEMAND_SQL,
    ),
    (board.keep_city_board, board.LEADERBOARD, streams.STREAM_CITY_BOARD_SQL),
    *JOINING_JOBS,
]


class FileStreamSource:
    """A streaming source directory where each message file is read as one micro-batch."""

    def __init__(self, spark, folder: Path, target: str):
        self.spark = spark
        self.folder = folder
        self.target = target
        folder.mkdir()

    def receive(self, messages: list[dict]) -> None:
        staging_path = self.folder / ".draft"
        pq.write_table(create_arrow_table(messages, FEED), staging_path)
        staging_path.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")

    def stream(self):
        return read_feed_stream(self.spark, str(self.folder), files_per_batch=1)

    def run(self, job, *batches: list[dict]) -> TableSet:
        for messages in batches:
            self.receive(messages)
        job(self.stream(), self.target).awaitTermination()
        return TableSet(self.spark, self.target)


@pytest.fixture
def inbox(spark, tmp_path, target):
    return FileStreamSource(spark, tmp_path / "inbox", target)


@pytest.mark.parametrize(
    ("job", "table", "sql"), JOBS, ids=[job.__name__ for job, _, _ in JOBS]
)
def test_recovers_from_failures_before_and_after_commit(
    inbox, awkward_dir, stopped_at_commit, job, table, sql
):
    feed = read_rows(awkward_dir, "trip_feed")
    with stopped_at_commit(2):
        inbox.run(job, feed[:200], feed[200:400])
    with stopped_at_commit(1, after=True):
        inbox.run(job)
    tables = inbox.run(job, feed[400:], [])
    assert_matches_sql(
        read_current_rows(tables, table) if table else compare_totals_by_day(tables),
        sql,
        awkward_dir,
    )


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    JOINING_JOBS,
    ids=[job.__name__ for job, _, _ in JOINING_JOBS],
)
def test_batches_too_large_to_broadcast_match_reference_sql(
    inbox, awkward_dir, as_if_large, job, table, sql
):
    feed = read_rows(awkward_dir, "trip_feed")
    assert_matches_sql(
        read_current_rows(inbox.run(job, feed[:200], feed[200:]), table),
        sql,
        awkward_dir,
    )


def test_validating_ingest_stores_or_quarantines_each_message_once(
    spark, inbox, stopped_at_commit
):
    zones = create_df(
        spark, [{"city": "Paris", "zone": zone} for zone in "AB"], SERVICE_ZONES
    )
    job = partial(ingest.ingest_valid_trips, service_zones=zones)
    valid = make_message(1)
    invalid = make_message(2, price_eur=0.0)
    with stopped_at_commit(2):
        inbox.run(job, [valid, valid, invalid], [invalid, make_message(3), valid])
    tables = inbox.run(job)
    assert sorted(rows_of(stored_trips(tables).select("message_id"))) == [(1,), (3,)]
    assert set(validate_totals(tables, stored_trips(tables)).values()) == {2}
    assert rows_of(tables.read(ingest.QUARANTINE).select("message_id", "reasons")) == [
        (2, "bad_price")
    ]


def test_rejects_target_with_missing_checkpoint(spark, inbox, target):
    with TableSet(spark, target).transaction("stream/ingest", batch=4):
        pass
    with pytest.raises(RuntimeError, match="_checkpoints/ingest is missing"):
        inbox.run(ingest.ingest_trips, [make_message(1)])


def test_streaming_enrichment_matches_batch(spark, awkward_dir, target):
    stream_df = with_calendar(
        read_feed_stream(spark, input_path(awkward_dir, "trip_feed"))
    )
    writer = stream_df.writeStream.trigger(availableNow=True)
    writer.start(
        f"{target}/rows", checkpointLocation=f"{target}/checkpoint"
    ).awaitTermination()
    batch_df = with_calendar(read_input(spark, awkward_dir, "trip_feed"))
    assert_rows_equal(spark.read.parquet(f"{target}/rows"), batch_df)


def test_running_ingest_reads_new_files_and_allows_interleaved_commits(
    spark, inbox, target
):
    query = ingest.ingest_trips(inbox.stream(), target, every="200 milliseconds")
    try:
        inbox.receive([make_message(1), make_message(2, timestamp="2020-01-01")])
        query.processAllAvailable()
        tables = TableSet(spark, target)
        assert set(validate_totals(tables, stored_trips(tables)).values()) == {2}
        expire_trips(tables, "2024-07-29")
        inbox.receive([make_message(3)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(rows_of(stored_trips(TableSet(spark, target)).select("trip_id"))) == [
        ("t1",),
        ("t3",),
    ]


def test_corrected_counters_apply_corrections_and_ignore_stale_messages(inbox):
    def run_batch(*messages: dict) -> list[tuple]:
        tables = inbox.run(corrections.keep_corrected_counters, list(messages))
        return rows_of(
            tables.read(corrections.CORRECTED_COUNTERS).select(
                "city", "date", "trip_count"
            )
        )

    assert run_batch(make_message(1, "2024-07-01", trip_id="t")) == [
        ("Paris", "2024-07-01", 1)
    ]
    correction = make_message(
        3, "2024-07-03", trip_id="t", city=None, timestamp="2023-01-01"
    )
    assert run_batch(correction) == [(None, "2023-01-01", 1)]
    assert run_batch(make_message(9, "2024-07-02", trip_id="t"), correction) == [
        (None, "2023-01-01", 1)
    ]


def test_routes_late_rows_to_backfill_and_others_to_main_table(inbox):
    departures = [
        "2024-07-01 07:00",
        "2024-07-01 06:59:59.999999",
        "2024-07-01 09:01",
        None,
    ]
    feed = [
        make_message(i, "2024-07-01 09:00", timestamp=ts)
        for i, ts in enumerate(departures)
    ]
    tables = inbox.run(ingest.split_late_trips, feed, feed[1:2])
    assert rows_of(tables.read(ingest.BACKFILL).select("message_id")) == [(1,), (1,)]
    assert sorted(rows_of(tables.read(ingest.MAIN).select("message_id"))) == [
        (0,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize(
    "middle", ["1970-01-29 00:00", "1970-01-28 23:59", "2024-03-31 02:30"]
)
def test_late_trip_merges_sessions_within_and_across_partitions(inbox, middle):
    """The session table has a partition boundary at midnight on 1970-01-29."""

    def run_batch(*offsets: int) -> list[tuple]:
        feed = [
            make_message(0, timestamp=to_datetime(middle) + timedelta(minutes=offset))
            for offset in offsets
        ]
        rows = rows_of(
            read_current_rows(
                inbox.run(sessions.keep_rider_sessions, feed), sessions.SESSIONS
            )
        )
        return sorted(
            ((start - to_datetime(middle)) // timedelta(minutes=1), count)
            for _, start, _, count in rows
        )

    assert run_batch(-118, 118, 178) == [(-118, 1), (118, 1), (178, 1)]
    assert run_batch(-59, 59) == [(-118, 2), (59, 2), (178, 1)]
    assert run_batch(0) == [(-118, 5), (178, 1)]


def test_counter_stream_increments_existing_counts(spark, inbox, target):
    full_reload(create_feed_df(spark, [make_message(1), make_message(2)]), target)
    assert rows_of(
        inbox.run(counters.keep_zone_counters, [make_message(3)]).read(ZONE_COUNTERS)
    ) == [("Paris", "A", 3)]


def test_late_trip_writes_only_new_and_superseded_sessions(inbox, target):
    initial_batch = [
        make_message(i, user_id=f"u{i % 10}", timestamp=f"2024-07-{i + 1:02}")
        for i in range(20)
    ]
    inbox.run(
        sessions.keep_rider_sessions,
        initial_batch,
        [make_message(20, user_id="u0", timestamp="2024-07-01 00:30")],
    )
    assert count_rows_on_disk(target) == 20 + 2


def test_corrected_counters_do_not_write_version_history(inbox, target):
    inbox.run(
        corrections.keep_corrected_counters,
        [make_message(i) for i in range(-5, 50)],
        [make_message(50)],
    )
    assert count_rows_on_disk(target) == 2


def test_corrected_counters_use_rocksdb_and_native_state_operator(spark, inbox, target):
    inbox.receive([make_message(i, trip_id=f"t{i % 20}") for i in range(50)])
    query = corrections.keep_corrected_counters(inbox.stream(), target)
    query.awaitTermination()
    [state_operator] = query.lastProgress.stateOperators
    assert (state_operator.operatorName, state_operator.numRowsTotal) == (
        "stateStoreSave",
        20,
    )
    assert "rocksdbSstFileSize" in state_operator.customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_multiple_versions_in_one_batch_update_count_once(inbox, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    versions = [
        make_message(i, "2024-07-01", trip_id="t", city=f"c{i}") for i in range(5)
    ]
    tables = inbox.run(
        corrections.keep_corrected_counters, versions[1:3], versions * 2, versions[::-1]
    )
    assert rows_of(
        tables.read(corrections.CORRECTED_COUNTERS).select("city", "trip_count")
    ) == [("c4", 1)]
