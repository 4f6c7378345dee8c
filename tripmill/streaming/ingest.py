"""Streaming jobs that ingest trips, deduplicate messages and route late-arriving rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import StreamingQuery

from tripmill.functions import wallclock
from tripmill.operators.quality import validate_messages
from tripmill.operators.trips import with_calendar
from tripmill.operators.versions import distinct_messages
from tripmill.plans.counting import increment_counters
from tripmill.schemas import DOUBLE, ENVELOPE, FEED, LONG, TEXT, build_schema
from tripmill.sources.store import to_store_schema, get_trips_table
from tripmill.sources.tableset import Layout, Table, TableSet
from tripmill.streaming.runner import start_table_sink
from tripmill.workspace import pin, run_concurrently

ON_TIME_SECONDS = 2 * 3600

_TIMINGS = ("on_time", "late", "early", "undated")

# A redelivered message keeps its original `received_at`, so deduplication only needs that day's partition.
_BY_RECEIVED_DAY = Layout(
    "day_number",
    lambda: wallclock.day_number("received_at"),
    ("message_id",),
    in_ranges=True,
)

MESSAGES = Table("messages", FEED, layout=_BY_RECEIVED_DAY)
SEEN_MESSAGES = Table("seen_messages", ENVELOPE, layout=_BY_RECEIVED_DAY)
QUARANTINE = Table("quarantine", build_schema(FEED, reasons=TEXT))
MAIN = Table("main", FEED)
BACKFILL = Table("backfill", FEED)
FEED_DELAYS = Table(
    "feed_delays",
    build_schema(
        city=TEXT,
        received_date=TEXT,
        **{f"{timing}_rows": LONG for timing in _TIMINGS},
        max_delay_seconds=DOUBLE,
    ),
    keys=("city", "received_date"),
    layout=Layout("month_number", lambda: wallclock.month_number("received_date")),
)


def ingest_trips(
    feed: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Append every incoming row to the trip store at `target` and increment both counter tables.

    All three tables are committed atomically, so they stay consistent for readers even if the job is interrupted.
    """
    return start_table_sink(feed, target, "ingest", _store_and_count, every)


def ingest_valid_trips(
    feed: DataFrame, target: str, every: str | None = None, *, service_zones: DataFrame
) -> StreamingQuery:
    """Like `ingest_trips`, but deduplicate and validate the messages first.

    Invalid messages are written to `quarantine` with their rejection reasons in the same commit.
    """

    def process_batch(tables: TableSet, batch: DataFrame) -> None:
        validated = pin(
            validate_messages(
                _deduplicate_messages(tables, SEEN_MESSAGES, batch), service_zones
            )
        )
        run_concurrently(
            tables.spark,
            lambda: _store_and_count(tables, validated.filter("accepted")),
            lambda: tables.append(QUARANTINE, validated.filter("NOT accepted")),
            lambda: tables.append(SEEN_MESSAGES, validated),
        )

    return start_table_sink(feed, target, "validated_ingest", process_batch, every)


def _store_and_count(tables: TableSet, messages: DataFrame) -> None:
    trips = to_store_schema(with_calendar(messages))
    run_concurrently(
        tables.spark,
        lambda: tables.append(get_trips_table(tables), trips),
        lambda: increment_counters(tables, trips),
    )


def drop_redeliveries(
    feed: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Write each feed message to `messages` exactly once, no matter how late its duplicates arrive.

    Batches are deduplicated against the table itself, so no separate streaming state accumulates.
    """
    return start_table_sink(feed, target, MESSAGES.name, _append_new_messages, every)


def _append_new_messages(tables: TableSet, batch: DataFrame) -> None:
    tables.append(MESSAGES, _deduplicate_messages(tables, MESSAGES, batch))


def _deduplicate_messages(
    tables: TableSet, seen_table: Table, batch: DataFrame
) -> DataFrame:
    """Return the batch's distinct messages that are not already in `seen_table`."""
    messages = distinct_messages(batch)
    if not tables.holds(seen_table):
        return messages
    incoming = pin(messages)
    seen_ids = tables.read(seen_table, seen_table.layout.parts_of(incoming)).select(
        "message_id"
    )
    return incoming.join(seen_ids, "message_id", "anti")


def split_late_trips(
    feed: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Append late rows to `backfill` and all others to `main`, and update `feed_delays` per city and day.

    A row is late if it was received more than two hours after its departure, regardless of processing time.
    """
    return start_table_sink(feed, target, "late_split", _route_and_record_delays, every)


def _route_and_record_delays(tables: TableSet, batch: DataFrame) -> None:
    classified = batch.withColumns(
        {"delay": _delay_seconds().cast("double"), "timing": _timing()}
    )
    delay_stats = classified.groupBy(
        "city", wallclock.format_date("received_at").alias("received_date")
    ).agg(
        *(
            count_if(col("timing") == timing).alias(f"{timing}_rows")
            for timing in _TIMINGS
        ),
        F.max("delay").alias("max_delay_seconds"),
    )
    run_concurrently(
        tables.spark,
        lambda: tables.append(BACKFILL, classified.filter("timing = 'late'")),
        lambda: tables.append(MAIN, classified.filter("timing != 'late'")),
        lambda: tables.merge(FEED_DELAYS, delay_stats, _merge_delays),
    )


def _merge_delays(current: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts = (F.sum(f"{timing}_rows").alias(f"{timing}_rows") for timing in _TIMINGS)
    max_delay = F.max("max_delay_seconds").alias("max_delay_seconds")
    return current.unionByName(new).groupBy(*keys).agg(*counts, max_delay)


def _delay_seconds() -> Column:
    return wallclock.seconds_between(col("timestamp"), col("received_at"))


def _timing() -> Column:
    delay = _delay_seconds()
    return (
        when(delay.isNull(), "undated")
        .when(delay < 0, "early")
        .when(delay <= ON_TIME_SECONDS, "on_time")
        .otherwise("late")
    )
