"""Load the feed into the trip store by full reload, incremental append or upsert."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from tripmill.operators.counters import city_hour_counts, city_zone_counts
from tripmill.operators.grouping import count_by, union_all, sum_by
from tripmill.operators.trips import filter_not_null, with_calendar
from tripmill.operators.versions import (
    distinct_messages,
    earliest_messages,
    latest_copies,
    latest_messages,
    message_order,
)
from tripmill.plans.checks import require_equal_totals
from tripmill.plans.counting import validate_totals
from tripmill.schemas import TRIP
from tripmill.sources.revisions import read_current_rows, get_tombstone_table
from tripmill.sources.store import (
    HOUR_COUNTERS,
    REJECTED_TRIPS,
    ZONE_COUNTERS,
    to_store_schema,
    replace_trips,
    stored_trips,
    get_trips_table,
)
from tripmill.sources.tableset import Layout, TableSet
from tripmill.workspace import pin, run_concurrently

log = logging.getLogger(__name__)

# Progress key that records the latest write after which the store was known to be deduplicated.
_ONE_ROW_PER_TRIP = "one_row_per_trip"


def full_reload(
    feed: DataFrame, target: str, layout: Layout | None = None, load: str | None = None
) -> TableSet:
    """Overwrite the entire store at `target` with the feed's rows and the two counter tables derived from them.

    The three tables are committed atomically, and only if their totals match.
    """
    tables = TableSet(feed.sparkSession, target)
    trips = with_calendar(feed)
    with tables.transaction(load):
        tables.clear()
        run_concurrently(
            tables.spark,
            lambda: replace_trips(tables, trips, layout),
            lambda: tables.replace(HOUR_COUNTERS, city_hour_counts(trips)),
            lambda: tables.replace(ZONE_COUNTERS, city_zone_counts(trips)),
        )
        totals = validate_totals(tables, stored_trips(tables))
    log.info("reloaded %s: %s", target, totals)
    return tables


def compare_totals_by_city(tables: TableSet) -> DataFrame:
    """Return stored trip and distinct date counts per city, with each counter table's row count and total."""
    daily_counts = count_by(stored_trips(tables), "city", "date")
    metrics = union_all(
        daily_counts.selectExpr(
            "city",
            "trip_count AS stored_trips",
            "int(date IS NOT NULL) AS stored_dates",
        ),
        tables.read(HOUR_COUNTERS).selectExpr(
            "city", "1 AS hour_rows", "trip_count AS hour_total"
        ),
        tables.read(ZONE_COUNTERS).selectExpr(
            "city", "1 AS zone_rows", "trip_count AS zone_total"
        ),
    )
    return sum_by(metrics.fillna(0), ["city"])


def compare_totals_by_day(tables: TableSet) -> DataFrame:
    """Return stored trip counts and hour counter metrics per city and date, with the city's zone counter total."""
    metrics = union_all(
        stored_trips(tables).selectExpr("city", "date", "1 AS stored_trips"),
        tables.read(HOUR_COUNTERS).selectExpr(
            "city", "date", "1 AS hour_rows", "trip_count AS hour_total"
        ),
    )
    daily_totals = sum_by(metrics.fillna(0), ["city", "date"])
    zone_counts = tables.read(ZONE_COUNTERS).selectExpr(
        "city AS zone_city", "trip_count AS city_zone_total"
    )
    joined = daily_totals.join(
        sum_by(zone_counts, ["zone_city"]), expr("city <=> zone_city"), "left"
    )
    return joined.drop("zone_city").fillna(0)


def append_all(tables: TableSet, messages: DataFrame, load: str) -> None:
    """Append every message as a trip, including duplicates, unless this `load` was already applied."""
    if not tables.has(f"append_all/{load}"):
        with tables.transaction(f"append_all/{load}"):
            tables.append(get_trips_table(tables), _to_stored_trips(messages))


def append_increments(tables: TableSet, increments: Mapping[str, DataFrame]) -> int:
    """Append new trips to the store one increment at a time, and return the number appended.

    The earliest message for each trip is used, and existing rows are never updated. Each increment is committed
    under its name, so reruns skip completed ones. Messages with a null trip_id go to `REJECTED_TRIPS`.
    Stored trip IDs are scanned once for all increments. An increment commits only if the store's row count
    grows by exactly its number of new trips.
    """
    pending = {
        name: messages
        for name, messages in increments.items()
        if not tables.has(f"append/{name}")
    }
    if not pending:
        return 0
    backlog = union_all(
        *(
            messages.withColumn("increment", lit(name))
            for name, messages in pending.items()
        )
    )
    new_trips, null_id_messages = run_concurrently(
        tables.spark,
        lambda: pin(_find_new_trips(tables, backlog)),
        lambda: pin(_find_new_null_id_messages(tables, backlog)),
    )
    expected = dict(count_by(new_trips, "increment").collect())
    for name in pending:
        in_increment = col("increment") == name
        with tables.transaction(f"append/{name}"):
            run_concurrently(
                tables.spark,
                partial(
                    _append_and_verify,
                    tables,
                    new_trips.filter(in_increment),
                    expected.get(name, 0),
                ),
                partial(
                    tables.append,
                    REJECTED_TRIPS,
                    _to_stored_trips(null_id_messages.filter(in_increment)),
                ),
            )
    log.info("appended trips: %s", expected)
    return sum(expected.values())


def _append_and_verify(tables: TableSet, messages: DataFrame, expected: int) -> None:
    """Append trips and verify the added row count. Existing files are unchanged, so only new files are counted."""
    if expected:
        table = get_trips_table(tables)
        was_deduplicated = _is_deduplicated(tables)
        tables.append(table, _to_stored_trips(messages))
        require_equal_totals(
            growth_of_store=tables.last_written(table).count(), new_trips=expected
        )
        if was_deduplicated:
            _mark_deduplicated(tables)


def _find_new_trips(tables: TableSet, messages: DataFrame) -> DataFrame:
    """Return the earliest message for each trip that is not yet in the store."""
    earliest = pin(earliest_messages(messages))
    return earliest.join(
        lookup_stored_trips(tables, earliest).select("trip_id").distinct(),
        "trip_id",
        "anti",
    )


def lookup_stored_trips(tables: TableSet, messages: DataFrame) -> DataFrame:
    """Return stored rows whose trip_id appears in `messages`, which should already be materialized with `pin`."""
    trip_ids = messages.select("trip_id")
    return read_current_rows(
        tables,
        get_trips_table(tables),
        among=lambda df: df.join(trip_ids, "trip_id", "semi"),
    )


def read_feed_sourced_trips(tables: TableSet) -> DataFrame:
    """Read the stored trips that originated from the feed."""
    return filter_not_null(stored_trips(tables), "message_id").select(TRIP.names)


def init_deduplicated_store(trips: DataFrame, target: str) -> TableSet:
    """Create a store with the last inserted row for each trip. Rows with a null trip_id go to `REJECTED_TRIPS`."""
    tables = TableSet(trips.sparkSession, target)
    with tables.transaction():
        _write_deduplicated_trips(tables, trips)
        _mark_deduplicated(tables)
    return tables


def upsert_messages(tables: TableSet, messages: DataFrame) -> None:
    """Upsert the latest message for each trip, replacing all trip fields on update.

    Stored trips track their source message, so batches may arrive out of order or be replayed. Only new versions
    and tombstones for superseded ones are written. If another job populated the store, it is deduplicated first
    and rows with a null trip_id are moved to `REJECTED_TRIPS`.
    """
    with tables.transaction():
        if not _is_deduplicated(tables):
            key_violations = count_by(stored_trips(tables), "trip_id").filter(
                "trip_count > 1 OR trip_id IS NULL"
            )
            if not key_violations.isEmpty():
                _write_deduplicated_trips(tables, stored_trips(tables))
        run_concurrently(
            tables.spark,
            lambda: _supersede_outdated_trips(
                tables, pin(with_calendar(latest_messages(messages)))
            ),
            lambda: tables.append(
                REJECTED_TRIPS,
                _to_stored_trips(_find_new_null_id_messages(tables, messages)),
            ),
        )
        _mark_deduplicated(tables)


def _is_deduplicated(tables: TableSet) -> bool:
    return (
        tables.progress(_ONE_ROW_PER_TRIP)
        == tables.writes(get_trips_table(tables))[-1:]
    )


def _mark_deduplicated(tables: TableSet) -> None:
    tables.record(_ONE_ROW_PER_TRIP, tables.writes(get_trips_table(tables))[-1:])


def _write_deduplicated_trips(tables: TableSet, trips: DataFrame) -> None:
    run_concurrently(
        tables.spark,
        lambda: replace_trips(tables, latest_copies(filter_not_null(trips, "trip_id"))),
        lambda: tables.append(
            REJECTED_TRIPS, to_store_schema(trips.filter("trip_id IS NULL"))
        ),
    )


def _supersede_outdated_trips(tables: TableSet, updates: DataFrame) -> None:
    table = get_trips_table(tables)
    matched = lookup_stored_trips(tables, updates)
    stored = matched.select(
        "trip_id", message_order().alias("version"), struct(*table.keys).alias("old")
    )
    is_newer = col("version").isNull() | (message_order() > col("version"))
    changes = pin(updates.join(stored, "trip_id", "left").filter(is_newer))
    run_concurrently(
        tables.spark,
        lambda: tables.append(
            table, to_store_schema(changes.withColumn("_id", col("old._id")))
        ),
        lambda: tables.append(
            get_tombstone_table(table), filter_not_null(changes, "old").select("old.*")
        ),
    )


def read_trips_with_outcome(tables: TableSet) -> DataFrame:
    """Read stored trips with their `outcome` across all upserts so far: 'kept', 'replaced' or 'inserted'."""
    outcome = (
        when(col("message_id").isNull(), "kept")
        .when(col("_id").isNull(), "inserted")
        .otherwise("replaced")
    )
    return stored_trips(tables).select(*TRIP.names, outcome.alias("outcome"))


def _find_new_null_id_messages(tables: TableSet, messages: DataFrame) -> DataFrame:
    """Return deduplicated messages with a null trip_id that are not yet in `REJECTED_TRIPS`."""
    null_id_messages = distinct_messages(messages.filter("trip_id IS NULL"))
    return null_id_messages.join(tables.read(REJECTED_TRIPS), "message_id", "anti")


def _to_stored_trips(messages: DataFrame) -> DataFrame:
    return to_store_schema(with_calendar(messages))
