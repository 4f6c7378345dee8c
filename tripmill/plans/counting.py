"""Counter table maintenance: incremental loads, log replay, reconciliation and full rebuilds."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tripmill.functions.picks import total
from tripmill.operators.aggregates import with_zone
from tripmill.operators.counters import (
    compare_counters,
    joint_counts,
    select_counter,
    replay_log,
)
from tripmill.operators.grouping import count_by, merge_counts, union_all
from tripmill.operators.trips import with_calendar
from tripmill.plans.backlog import get_increments_after
from tripmill.plans.checks import require_equal_totals
from tripmill.schemas import INT, LONG, TEXT, build_schema
from tripmill.sources.store import HOUR_COUNTERS, ZONE_COUNTERS
from tripmill.sources.tableset import Table, TableSet
from tripmill.workspace import pin, run_concurrently

log = logging.getLogger(__name__)

COUNTER_TABLES = (HOUR_COUNTERS, ZONE_COUNTERS)
ADJUSTMENTS = Table(
    "adjustments",
    build_schema(
        counter_name=TEXT,
        city=TEXT,
        date=TEXT,
        hour=INT,
        zone=TEXT,
        counted=LONG,
        expected=LONG,
        adjustment=LONG,
    ),
)


def add_counts(tables: TableSet, counter: Table, counts: DataFrame, load: str) -> None:
    """Merge counts, such as initial values, into a counter table, unless this `load` was already applied."""
    if not tables.has(f"{counter.name}/{load}"):
        with tables.transaction(f"{counter.name}/{load}"):
            tables.merge(counter, counts, merge_counts)


def apply_loads(
    tables: TableSet, counter: Table, loads: Mapping[str, DataFrame]
) -> None:
    """Add each named load's trip counts to a counter table exactly once, even if the load is resubmitted."""
    for name, trips in loads.items():
        add_counts(tables, counter, count_by(with_zone(trips), *counter.keys), name)


def apply_backlog(
    tables: TableSet, counter: Table, feed: DataFrame, loads: int = 1
) -> None:
    """Update a counter table with the feed rows after that table's backlog high-water mark."""
    progress_key = f"backlog/{counter.name}"
    for mark, messages in get_increments_after(
        feed, tables.progress(progress_key), loads
    ).items():
        with tables.transaction(progress_key, list(mark)):
            tables.merge(
                counter,
                count_by(with_zone(with_calendar(messages)), *counter.keys),
                merge_counts,
            )


def increment_counters(tables: TableSet, trips: DataFrame) -> None:
    """Increment both counter tables from a single scan of `trips`. Must be called inside a transaction."""
    counts = pin(joint_counts(trips))
    merges = (
        partial(
            tables.merge, counter, select_counter(counts, counter.name), merge_counts
        )
        for counter in COUNTER_TABLES
    )
    run_concurrently(tables.spark, *merges)


def restore_from_log(tables: TableSet, counter_log: DataFrame) -> DataFrame:
    """Overwrite both counter tables by replaying the log, and return the `replay_log` result."""
    restored = pin(replay_log(counter_log))
    with tables.transaction():
        _replace_all(
            tables,
            {
                counter: select_counter(restored, counter.name)
                for counter in COUNTER_TABLES
            },
        )
    return restored


def read_counters(tables: TableSet) -> DataFrame:
    """Return the union of both stored counter tables, keyed by `COMBINED_COUNTER_KEYS`."""
    return union_all(
        *(
            tables.read(counter).withColumn("counter_name", lit(counter.name))
            for counter in COUNTER_TABLES
        )
    )


def reconcile_counter_tables(
    tables: TableSet, counters: DataFrame, trips: DataFrame
) -> DataFrame:
    """Reconcile `counters`, keyed by `COMBINED_COUNTER_KEYS`, against `trips` and write the corrected tables.

    Also writes and returns the adjustments. The transaction commits only if each corrected table sums to the
    number of trips.
    """
    comparison = pin(compare_counters(counters, trips))
    corrected = comparison.withColumn(
        "trip_count", col("counted") + col("adjustment")
    ).filter("trip_count > 0")
    outputs = {
        counter: select_counter(corrected, counter.name) for counter in COUNTER_TABLES
    }
    with tables.transaction():
        _replace_all(
            tables, {**outputs, ADJUSTMENTS: comparison.filter("adjustment != 0")}
        )
        log.info("counters repaired: %s", validate_totals(tables, trips))
    return tables.read(ADJUSTMENTS)


def rebuild(
    tables: TableSet,
    trips: DataFrame,
    initial_counts: Mapping[Table, DataFrame] | None = None,
) -> None:
    """Overwrite both counter tables with counts computed from `trips`, plus any `initial_counts`."""
    counts = pin(joint_counts(trips))
    outputs = {
        counter: select_counter(counts, counter.name) for counter in COUNTER_TABLES
    }
    for counter, values in (initial_counts or {}).items():
        outputs[counter] = merge_counts(values, outputs[counter], counter.keys)
    with tables.transaction():
        _replace_all(tables, outputs)


def validate_totals(tables: TableSet, trips: DataFrame) -> dict[str, int]:
    """Return the trip count and each counter table's total. Raises `TotalsMismatchError` if they differ."""
    counts = union_all(
        trips.select(lit(1).alias("trips")),
        *(
            tables.read(counter).select(col("trip_count").alias(counter.name))
            for counter in COUNTER_TABLES
        ),
    )
    totals = (
        counts.agg(*(total(name).alias(name) for name in counts.columns))
        .first()
        .asDict()
    )
    require_equal_totals(**totals)
    return totals


def _replace_all(tables: TableSet, outputs: Mapping[Table, DataFrame]) -> None:
    run_concurrently(
        tables.spark,
        *(partial(tables.replace, table, df) for table, df in outputs.items()),
    )
