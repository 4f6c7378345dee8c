"""Incremental sessionization of riders' trips, which may arrive out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, floor, sequence, when
from pyspark.sql.streaming import StreamingQuery

from tripmill.functions import wallclock
from tripmill.operators.joins import Lookup
from tripmill.operators.riders import (
    SESSION_GAP_MINUTES,
    merge_sessions,
    to_single_trip_sessions,
)
from tripmill.schemas import LONG, TEXT, TIMESTAMP_NTZ, build_schema
from tripmill.sources.revisions import read_current_rows, get_tombstone_table
from tripmill.sources.tableset import Layout, Table, TableSet
from tripmill.streaming.runner import start_table_sink
from tripmill.workspace import pin, run_concurrently

_PERIOD_MINUTES = 28 * 24 * 60
_CROSS_PERIOD_PARTITION = 2**31 - 1


def _period(column: str, offset_minutes: int = 0) -> Column:
    return floor((wallclock.epoch_minute(column) + offset_minutes) / _PERIOD_MINUTES)


def _session_partition() -> Column:
    """Return the four-week period containing the gap-padded session, or the cross-period partition if none does."""
    start_period = _period("first_departure", -SESSION_GAP_MINUTES)
    return when(
        start_period == _period("last_departure", SESSION_GAP_MINUTES), start_period
    ).otherwise(_CROSS_PERIOD_PARTITION)


SESSIONS = Table(
    "rider_sessions",
    build_schema(
        user_id=TEXT,
        first_departure=TIMESTAMP_NTZ,
        last_departure=TIMESTAMP_NTZ,
        trip_count=LONG,
    ),
    # Every update increases `trip_count`, so a new version of a session never reuses an earlier key.
    keys=("user_id", "first_departure", "last_departure", "trip_count"),
    layout=Layout("period", _session_partition, ("user_id",), in_ranges=True),
)


def keep_rider_sessions(
    feed: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `rider_sessions`, splitting each rider's departures at inactivity gaps of an hour or more.

    No session is ever final, since a late trip may extend it or merge it with the next. That rules out Spark's
    session windows, which drop late rows and process all of a rider's rows in one task. A batch writes only new
    sessions and tombstones for superseded ones, so read the table with `read_current_rows`.
    """
    return start_table_sink(
        to_single_trip_sessions(feed), target, SESSIONS.name, _upsert_sessions, every
    )


def _upsert_sessions(tables: TableSet, departures: DataFrame) -> None:
    incoming = merge_sessions(departures)
    if not tables.holds(SESSIONS):
        tables.append(SESSIONS, incoming)
        return
    incoming = pin(incoming)
    periods = incoming.select(
        explode(sequence(_period("first_departure"), _period("last_departure")))
    )
    partitions = {row[0] for row in periods.distinct().collect()} | {
        _CROSS_PERIOD_PARTITION
    }
    riders = Lookup(incoming.select("user_id").distinct())
    existing = pin(
        read_current_rows(
            tables,
            SESSIONS,
            partitions,
            among=lambda df: riders.join(df, ["user_id"], "semi"),
        )
    )
    merged = pin(merge_sessions(existing.unionByName(incoming)))
    run_concurrently(
        tables.spark,
        lambda: tables.append(
            SESSIONS, merged.join(existing, list(SESSIONS.keys), "anti")
        ),
        lambda: tables.append(
            get_tombstone_table(SESSIONS),
            existing.join(merged, list(SESSIONS.keys), "anti"),
        ),
    )
