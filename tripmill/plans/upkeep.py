"""Maintenance jobs for the trip store.

Jobs that take `trips` clean them and overwrite the stored trips with the result. To clean a store in place,
pass `lookup_trips(tables)`: the job then fails if another job has modified the store since that read. None of
these jobs update the counter tables; use `counting.reconcile_counter_tables` to reconcile them.
"""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tripmill.functions.wallclock import timestamp_ntz_literal
from tripmill.operators import quality
from tripmill.operators.grouping import union_all
from tripmill.operators.versions import split_duplicates
from tripmill.schemas import KEYED_TRIP, TEXT, build_schema
from tripmill.sources.revisions import (
    read_current_rows,
    drop_superseded,
    get_tombstone_table,
)
from tripmill.sources.store import ARCHIVE, replace_trips, stored_trips, get_trips_table
from tripmill.sources.tableset import Layout, Table, TableSet
from tripmill.workspace import pin, run_concurrently

KEEP_DAYS = 365
REMOVED_DUPLICATES = Table("removed_copies", build_schema(KEYED_TRIP, replaced_by=TEXT))


def compact_duplicates(tables: TableSet, trips: DataFrame) -> DataFrame:
    """Store only the last inserted row of each trip, and return those rows as produced by `split_duplicates`.

    The duplicates are appended to `removed_copies`, with `replaced_by` set to the `_id` of the retained row.
    """
    deduplicated, duplicates = split_duplicates(trips)
    with tables.transaction():
        run_concurrently(
            tables.spark,
            lambda: replace_trips(tables, deduplicated),
            lambda: tables.append(REMOVED_DUPLICATES, duplicates),
        )
    return deduplicated


def repair_calendar(tables: TableSet, trips: DataFrame) -> DataFrame:
    """Store all trips with calendar columns recomputed from their timestamps, and return the mismatches found."""
    with tables.transaction():
        replace_trips(tables, quality.repair_calendar(trips))
    return quality.find_calendar_mismatches(trips)


def standardize_cities(
    tables: TableSet, trips: DataFrame, service_zones: DataFrame
) -> DataFrame:
    """Store all trips with served city names normalized, and return the mapping for every spelling."""
    city_mapping = pin(quality.build_city_name_mapping(trips, service_zones))
    with tables.transaction():
        replace_trips(tables, quality.normalize_city_names(trips, city_mapping))
    return city_mapping


def is_expired(as_of: str, keep_days: int = KEEP_DAYS) -> Column:
    """Return whether a trip departed more than `keep_days` days before `as_of`. Null timestamps never expire."""
    cutoff = date.fromisoformat(as_of) - timedelta(days=keep_days)
    return col("timestamp").isNotNull() & (
        col("timestamp") < timestamp_ntz_literal(cutoff.isoformat())
    )


def expire_trips(tables: TableSet, as_of: str, keep_days: int = KEEP_DAYS) -> None:
    """Move trips that departed more than `keep_days` days before the date `as_of` to the archive.

    The archive is written first, then both tables are committed atomically, so a row is always in exactly
    one of them. Only the partitions that contain expired trips are rewritten.
    """
    table = get_trips_table(tables)
    expired = is_expired(as_of, keep_days)
    partitions = table.layout.parts_of(stored_trips(tables).filter(expired))
    if partitions:
        with tables.transaction():
            affected_trips = read_current_rows(tables, table, partitions)
            tables.append(ARCHIVE, affected_trips.filter(expired))
            tables.replace(
                table,
                affected_trips.filter(~expired),
                partitions,
                shuffle=tables.holds(get_tombstone_table(table)),
            )


def summarize_retention_by_city(tables: TableSet) -> DataFrame:
    """Count retained and archived trips per city, with the oldest retained and newest archived departure times."""
    all_trips = union_all(
        stored_trips(tables).selectExpr(
            "city", "true AS is_kept", "timestamp AS kept_at"
        ),
        tables.read(ARCHIVE).selectExpr(
            "city", "false AS is_kept", "timestamp AS archived_at"
        ),
    )
    return all_trips.groupBy("city").agg(
        count_if("is_kept").alias("kept_trips"),
        count_if(~col("is_kept")).alias("archived_trips"),
        F.min("kept_at").alias("oldest_kept"),
        F.max("archived_at").alias("newest_archived"),
    )


def consolidate(
    tables: TableSet, layout: Layout | None = None, extra_tables: Iterable[Table] = ()
) -> None:
    """Drop superseded rows and compact small files in the trips table and in `extra_tables`.

    If a new `layout` is given, all trips are rewritten using it.
    """
    with tables.transaction():
        if layout not in (None, get_trips_table(tables).layout):
            replace_trips(tables, stored_trips(tables), layout)
        for table in (get_trips_table(tables), *extra_tables):
            drop_superseded(tables, table)
            tables.merge_small_folders(table)
