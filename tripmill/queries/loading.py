"""Queries that load, look up and export trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripmill.operators import aggregates
from tripmill.operators.grouping import union_all
from tripmill.operators.trips import filter_trips
from tripmill.plans import external, intake, loading
from tripmill.plans.backlog import split_by_arrival
from tripmill.queries.common import (
    TRIP_COLUMN_LIST,
    FEATURED_CITY,
    FEATURED_DATE,
    FEED_TRIPS,
    DEDUPLICATED_TRIPS,
    LATEST_MESSAGES,
    STORE_AND_FEED,
    city_stats_sql,
)
from tripmill.schemas import KEYED_TRIP, TRIP
from tripmill.sources import exchange, store
from tripmill.sources.external import ExternalTable
from tripmill.sources.tables import read_input
from tripmill.workspace import new_scratch_path


def full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully reload the store and both counter tables from the feed, and compare their totals per city."""
    feed = read_input(spark, data_dir, "trip_feed")
    return loading.compare_totals_by_city(
        loading.full_reload(feed, new_scratch_path(spark, "store"))
    )


FULL_RELOAD_SQL = f"""
SELECT city, count(*) AS stored_trips, count(DISTINCT date) AS stored_dates,
    count(DISTINCT [date, hour::VARCHAR]) AS hour_rows, count(*) AS hour_total,
    count(DISTINCT [zone_start]) AS zone_rows, count(*) AS zone_total
FROM {FEED_TRIPS} GROUP BY city
"""


def append_feed_increments(
    spark: SparkSession, data_dir: str, increments: int = 3
) -> DataFrame:
    """Incrementally append the feed's new trips to the store, and return the appended trips."""
    tables = store.write_store(
        read_input(spark, data_dir, "trips"), new_scratch_path(spark, "store")
    )
    backlog = split_by_arrival(read_input(spark, data_dir, "trip_feed"), increments)
    loading.append_increments(tables, backlog)
    return loading.read_feed_sourced_trips(tables)


APPEND_FEED_INCREMENTS_SQL = f"""
SELECT {TRIP_COLUMN_LIST} FROM {FEED_TRIPS} AS feed
WHERE trip_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trips WHERE trips.trip_id = feed.trip_id)
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at, message_id) = 1
"""


def upsert_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the store, keeping the latest version of each trip."""
    tables = loading.init_deduplicated_store(
        read_input(spark, data_dir, "trips"), new_scratch_path(spark, "store")
    )
    loading.upsert_messages(tables, read_input(spark, data_dir, "trip_feed"))
    return loading.read_trips_with_outcome(tables)


UPSERT_TRIPS_SQL = f"""
SELECT {TRIP_COLUMN_LIST},
    CASE WHEN trip_id IN (SELECT trip_id FROM trips) THEN 'replaced' ELSE 'inserted' END AS outcome
FROM {LATEST_MESSAGES}
UNION ALL
SELECT {TRIP_COLUMN_LIST}, 'kept' FROM {DEDUPLICATED_TRIPS} AS stored
WHERE trip_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trip_feed WHERE trip_feed.trip_id = stored.trip_id)
"""


def import_trip_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import another store's JSON Lines export, and return each line's status and parsed trip."""
    lines = read_input(spark, data_dir, "trip_export")
    return intake.import_lines(lines, new_scratch_path(spark, "import")).verdicts


IMPORT_TRIP_EXPORT_SQL = r"""
WITH parsed AS (
    SELECT line_id, line_text, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS body FROM trip_export),
judged AS (
    SELECT line_id, body, CASE
        WHEN line_text IS NULL OR regexp_full_match(line_text, '[ \t\r\n]*') THEN 'blank'
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN NOT list_has_all(['VARCHAR', 'NULL'], json_type(body,
                ['$.trip_id', '$.user_id', '$.city', '$.zone_start', '$.zone_end', '$.timestamp']))
            OR NOT list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'],
                json_type(body, ['$.distance_km', '$.price_eur']))
            OR NOT regexp_full_match(body ->> 'timestamp',
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            OR ((body ->> 'timestamp') IS NOT NULL AND try_cast(body ->> 'timestamp' AS TIMESTAMP) IS NULL)
            THEN 'bad_value'
        ELSE 'ok' END AS status
    FROM parsed)
SELECT line_id, status, trip ->> 'trip_id' AS trip_id, trip ->> 'user_id' AS user_id, trip ->> 'city' AS city,
    trip ->> 'zone_start' AS zone_start, trip ->> 'zone_end' AS zone_end,
    (trip ->> 'distance_km')::DOUBLE AS distance_km, (trip ->> 'price_eur')::DOUBLE AS price_eur,
    (trip ->> 'timestamp')::TIMESTAMP AS "timestamp"
FROM (SELECT *, CASE WHEN status = 'ok' THEN body END AS trip FROM judged)
"""


def discover_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types in each exported file, and any drift from the trip schema."""
    return intake.write_field_report(
        read_input(spark, data_dir, "trip_export"), new_scratch_path(spark, "fields")
    )


def validate_trip_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each message against the service zones and allowed ranges, and quarantine those that fail."""
    feed = read_input(spark, data_dir, "trip_feed", verify=True)
    zones = read_input(spark, data_dir, "service_zones")
    return intake.validate_feed(
        feed, zones, new_scratch_path(spark, "validated")
    ).verdicts


VALIDATE_TRIP_FEED_SQL = """
WITH judged AS (
    SELECT message_id, concat_ws(',',
        CASE WHEN coalesce(trip_id, '') = '' THEN 'missing_trip_id' END,
        CASE WHEN coalesce(user_id, '') = '' THEN 'missing_user_id' END,
        CASE WHEN zones IS NULL THEN 'unknown_city' END,
        CASE WHEN list_contains(zones, zone_start) IS NOT TRUE THEN 'unknown_zone_start' END,
        CASE WHEN list_contains(zones, zone_end) IS NOT TRUE THEN 'unknown_zone_end' END,
        CASE WHEN (distance_km BETWEEN 0.5 AND 50) IS NOT TRUE THEN 'bad_distance' END,
        CASE WHEN (price_eur BETWEEN 1 AND 25) IS NOT TRUE THEN 'bad_price' END,
        CASE WHEN ("timestamp" BETWEEN received_at - INTERVAL 365 DAY AND received_at) IS NOT TRUE
            THEN 'bad_timestamp' END) AS reasons
    FROM trip_feed LEFT JOIN (SELECT city, list(zone) AS zones FROM service_zones GROUP BY city) USING (city))
SELECT message_id, count(*) AS deliveries, reasons = '' AS accepted, reasons
FROM judged GROUP BY message_id, reasons
"""


def export_city_trips(
    spark: SparkSession, data_dir: str, city: str = FEATURED_CITY
) -> DataFrame:
    """Export all trips for one city as JSON Lines, and read them back."""
    export_dir = new_scratch_path(spark, "export")
    exchange.write_trips(
        filter_trips(read_input(spark, data_dir, "trips"), city), export_dir
    )
    return exchange.read_trips(spark, export_dir)


EXPORT_CITY_TRIPS_SQL = (
    f"SELECT {TRIP_COLUMN_LIST} FROM trips WHERE city = '{FEATURED_CITY}'"
)


def trips_roundtrip(
    spark: SparkSession, data_dir: str, file_format: str = "orc"
) -> DataFrame:
    """Bulk export all trips to another file format, and read them back."""
    export_dir = new_scratch_path(spark, "export")
    exchange.write_trips(read_input(spark, data_dir, "trips"), export_dir, file_format)
    return exchange.read_trips(spark, export_dir, file_format)


TRIPS_ROUNDTRIP_SQL = f"SELECT {TRIP_COLUMN_LIST} FROM trips"


def lookup_trips_by_date(
    spark: SparkSession, data_dir: str, date: str = FEATURED_DATE
) -> DataFrame:
    """Write the store partitioned by day, and look up all trips for one date."""
    store_dir = new_scratch_path(spark, "store")
    store.write_store(read_input(spark, data_dir, "trips"), store_dir, store.BY_DAY)
    return store.read_store(spark, store_dir, date=date).select(KEYED_TRIP.names)


LOOKUP_TRIPS_BY_DATE_SQL = (
    f"SELECT _id, {TRIP_COLUMN_LIST} FROM trips WHERE date = '{FEATURED_DATE}'"
)


def lookup_trips_by_city_date(
    spark: SparkSession,
    data_dir: str,
    city: str = FEATURED_CITY,
    date: str = FEATURED_DATE,
) -> DataFrame:
    """Write the store with a city and date layout, and look up the trips for one city and date."""
    store_dir = new_scratch_path(spark, "store")
    store.write_store(read_input(spark, data_dir, "trips"), store_dir, store.BY_CITY)
    return store.read_store(spark, store_dir, city, date).select(KEYED_TRIP.names)


LOOKUP_TRIPS_BY_CITY_DATE_SQL = (
    f"{LOOKUP_TRIPS_BY_DATE_SQL} AND city = '{FEATURED_CITY}'"
)


def index_trip_store(
    spark: SparkSession,
    data_dir: str,
    city: str | None = FEATURED_CITY,
    date: str | None = FEATURED_DATE,
) -> DataFrame:
    """Write one store, append the feed, and look up trips by city, by date and by both, without full scans."""
    tables = store.write_store(
        read_input(spark, data_dir, "trips"), new_scratch_path(spark, "store")
    )
    loading.append_all(tables, read_input(spark, data_dir, "trip_feed"), "feed")
    lookups = {"city": (city, None), "date": (None, date), "city_date": (city, date)}
    results = (
        store.lookup_trips(tables, *filters).withColumn("lookup", lit(name))
        for name, filters in lookups.items()
    )
    return union_all(*results).select("lookup", *TRIP.names)


INDEX_TRIP_STORE_SQL = f"""
SELECT 'city' AS lookup, * FROM {STORE_AND_FEED} WHERE city = '{FEATURED_CITY}'
UNION ALL SELECT 'date', * FROM {STORE_AND_FEED} WHERE date = '{FEATURED_DATE}'
UNION ALL SELECT 'city_date', * FROM {STORE_AND_FEED} WHERE city = '{FEATURED_CITY}' AND date = '{FEATURED_DATE}'
"""


def external_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into external document and counter stores, and return city statistics for the loaded trips.

    The stores are configured by the `spark.tripmill.external.*` settings. An unconfigured table falls back to
    a directory of files, without indexes. Every row includes each table's output format, the number of
    indexes created, and the number of tables that used the fallback.
    """
    fallback_formats = {
        "trips": "json",
        "trips_by_hour": "parquet",
        "trips_by_zone": "parquet",
    }
    configured_tables = {
        name: ExternalTable.from_settings(spark, name) for name in fallback_formats
    }
    targets = {
        name: table
        or ExternalTable(
            fallback_formats[name], {"path": new_scratch_path(spark, name)}
        )
        for name, table in configured_tables.items()
    }
    loaded_trips = external.load_external(
        read_input(spark, data_dir, "trip_feed"), *targets.values()
    )
    return aggregates.compute_city_stats(loaded_trips).select(
        "*",
        *(lit(table.format).alias(f"{name}_format") for name, table in targets.items()),
        lit(len(targets["trips"].indexes)).alias("trip_indexes"),
        lit(sum(table is None for table in configured_tables.values())).alias(
            "stand_ins"
        ),
    )


EXTERNAL_STORE_LOAD_SQL = f"""
SELECT *, 'json' AS trips_format, 'parquet' AS trips_by_hour_format, 'parquet' AS trips_by_zone_format,
    0 AS trip_indexes, 3 AS stand_ins
FROM {city_stats_sql("trip_feed")}
"""
