"""The trip store: trips and their two counter tables, laid out for data skipping.

Layouts serve the same purpose as database indexes. Lookups prune partitions, and rows are sorted within
each partition so that Parquet statistics skip most of the remaining data. By default, a store of any size
is partitioned by month and then by city hash bucket, so lookups by date, by city or by both
all skip files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    lit,
    lpad,
    month,
    pmod,
    translate,
    xxhash64,
    year,
)

from tripmill.functions.wallclock import seconds_between, timestamp_ntz_literal
from tripmill.operators.trips import filter_trips
from tripmill.schemas import (
    ENVELOPE,
    HOUR_COUNTS,
    KEYED_TRIP,
    TRIP,
    ZONE_COUNTS,
    build_schema,
)
from tripmill.sources.revisions import read_current_rows, get_tombstone_table
from tripmill.sources.tableset import Layout, Table, TableSet

# Stored trips keep their lineage: `_id` if imported from another store, the envelope if ingested from the feed.
STORED_TRIP = build_schema(KEYED_TRIP, ENVELOPE)

CITY_BUCKETS = 64
CITY_BUCKETS_PER_MONTH = 8


def _day_partition() -> Column:
    """Return the `date` column as a YYYYMMDD integer, or 0 if it is not a valid date."""
    day = col("date").try_cast("date")
    return coalesce(
        year(day).cast("long") * 10_000 + month(day) * 100 + F.day(day), lit(0)
    )


def _month_partition() -> Column:
    return floor(_day_partition() / 100)


def _city_bucket(buckets: int = CITY_BUCKETS) -> Column:
    """Hash the city into a bucket, since directory names cannot represent null, empty or very long values."""
    return pmod(xxhash64("city"), lit(buckets))


_MONTHLY_CITY_BUCKET_LAYOUT = Layout(
    "city_bucket", lambda: _city_bucket(CITY_BUCKETS_PER_MONTH)
)

BY_DAY = Layout("day", _day_partition, ("city", "timestamp"))
BY_MONTH = Layout(
    "month",
    _month_partition,
    ("date", "city", "timestamp"),
    in_ranges=True,
    buckets=_MONTHLY_CITY_BUCKET_LAYOUT,
)
BY_CITY = Layout(
    "city_bucket", _city_bucket, ("city", "date", "timestamp"), in_ranges=True
)
LAYOUTS = {layout.name: layout for layout in (BY_DAY, BY_MONTH, BY_CITY)}

HOUR_COUNTERS = Table(
    "trips_by_hour",
    HOUR_COUNTS,
    ("city", "date", "hour"),
    Layout("month", _month_partition),
)
ZONE_COUNTERS = Table("trips_by_zone", ZONE_COUNTS, ("city", "zone"))
REJECTED_TRIPS = Table("set_aside", STORED_TRIP)
ARCHIVE = Table("archive", STORED_TRIP, layout=BY_MONTH)


def get_trips_table(tables: TableSet) -> Table:
    """Return the trips table with its existing layout, defaulting to `BY_MONTH` if the table is empty."""
    return _build_trips_table(LAYOUTS.get(tables.layout_name("trips"), BY_MONTH))


def _build_trips_table(layout: Layout) -> Table:
    return Table(
        "trips", STORED_TRIP, ("trip_id", "_id", "message_id", "city", "date"), layout
    )


def stored_trips(tables: TableSet) -> DataFrame:
    """Return all current trips in the store, exactly as they were written."""
    return read_current_rows(tables, get_trips_table(tables))


def to_store_schema(trips: DataFrame) -> DataFrame:
    """Select the store's columns, filling missing lineage columns with nulls."""
    missing_fields = (
        field for field in STORED_TRIP if field.name not in TRIP.names + trips.columns
    )
    null_columns = {
        field.name: lit(None).cast(field.dataType) for field in missing_fields
    }
    return trips.withColumns(null_columns).select(STORED_TRIP.names)


def hex_key(number: Column, digits: int = 24) -> Column:
    """Format a number as zero-padded hex, so that keys sort in numeric order."""
    return lpad(translate(F.hex(number), "ABCDEF", "abcdef"), digits, "0")


def store_key() -> Column:
    """Return a trip's `_id`. For feed trips, derive one in the same format from `received_at` and `message_id`.

    Redelivered messages are exact duplicates, so they get the same key.
    """
    epoch_seconds = seconds_between(
        timestamp_ntz_literal("1970-01-01"), col("received_at")
    ).cast("long")
    return coalesce(
        "_id", concat(hex_key(epoch_seconds, 8), hex_key(col("message_id"), 16))
    )


def replace_trips(
    tables: TableSet, trips: DataFrame, layout: Layout | None = None
) -> None:
    """Overwrite all stored trips, keeping the current layout unless one is given. Call within a transaction."""
    table = _build_trips_table(layout) if layout else get_trips_table(tables)
    tables.replace(table, to_store_schema(trips))
    tables.clear(get_tombstone_table(table))


def write_store(
    trips: DataFrame, target: str, layout: Layout | None = None
) -> TableSet:
    """Overwrite all trips in the store at `target` with `trips`, leaving their values unchanged."""
    tables = TableSet(trips.sparkSession, target)
    with tables.transaction():
        replace_trips(tables, trips, layout)
    return tables


def open_store(spark: SparkSession, target: str) -> TableSet:
    """Open an existing store, or raise `FileNotFoundError` if there is none."""
    tables = TableSet(spark, target)
    if tables.version == 0:
        raise FileNotFoundError(f"no trip store at {target}")
    return tables


def read_store(
    spark: SparkSession, target: str, city: str | None = None, date: str | None = None
) -> DataFrame:
    """Open the store at `target` and query it with `lookup_trips`."""
    return lookup_trips(open_store(spark, target), city, date)


def lookup_trips(
    tables: TableSet, city: str | None = None, date: str | None = None
) -> DataFrame:
    """Return stored trips with `_id` populated, filtered by city, date or both. None or '' means no filter."""
    table = get_trips_table(tables)
    layout = table.layout
    lookup_df = tables.spark.range(1, numPartitions=1).select(
        lit(city).alias("city"), lit(date).alias("date")
    )
    partitions = (
        layout.parts_of(lookup_df) if (city if layout is BY_CITY else date) else None
    )
    buckets = layout.buckets.parts_of(lookup_df) if city and layout.buckets else None
    trips = read_current_rows(
        tables,
        table,
        partitions,
        buckets,
        among=lambda df: filter_trips(df, city, date),
    )
    return trips.withColumn("_id", store_key())
