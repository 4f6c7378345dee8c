"""Running counts. No watermark is used because trips can arrive over a year late and must still be counted."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripmill.functions import wallclock
from tripmill.operators.counters import city_hour_counts, city_zone_counts
from tripmill.operators.demand import sliding_demand
from tripmill.operators.grouping import merge_counts
from tripmill.operators.trips import with_calendar
from tripmill.schemas import LONG, TEXT, TIMESTAMP_NTZ, build_schema
from tripmill.sources.store import HOUR_COUNTERS, ZONE_COUNTERS
from tripmill.sources.tableset import Layout, Table, TableSet
from tripmill.streaming.runner import start_table_sink

SLIDING_DEMAND = Table(
    "sliding_demand",
    build_schema(
        city=TEXT, window_start=TIMESTAMP_NTZ, window_end=TIMESTAMP_NTZ, trip_count=LONG
    ),
    keys=("city", "window_start", "window_end"),
    layout=Layout("month_number", lambda: wallclock.month_number("window_start")),
)


def keep_hour_counters(
    feed: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains `trips_by_hour`: trip counts by city, date and hour."""
    return _start_counter_stream(
        with_calendar(feed), city_hour_counts, HOUR_COUNTERS, target, every
    )


def keep_zone_counters(
    feed: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains `trips_by_zone`: departure counts by city and zone."""
    return _start_counter_stream(feed, city_zone_counts, ZONE_COUNTERS, target, every)


def keep_sliding_demand(
    feed: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains `sliding_demand`: trips per city in one-hour windows sliding every 15 minutes."""
    return _start_counter_stream(feed, sliding_demand, SLIDING_DEMAND, target, every)


def _start_counter_stream(
    feed: DataFrame,
    count_fn: Callable[[DataFrame], DataFrame],
    table: Table,
    target: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that adds each micro-batch's counts to the table's existing counts exactly once."""

    def merge_batch(tables: TableSet, batch_df: DataFrame) -> None:
        tables.merge(table, count_fn(batch_df), merge_counts)

    projected_feed = feed.drop(
        "message_id",
        "received_at",
        "trip_id",
        "user_id",
        "zone_end",
        "distance_km",
        "price_eur",
    )
    return start_table_sink(projected_feed, target, table.name, merge_batch, every)
