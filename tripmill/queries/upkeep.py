"""Profiling and maintenance queries for the trip store."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.functions.text import UUID_PATTERN
from tripmill.functions.wallclock import WEEKDAYS
from tripmill.operators import quality
from tripmill.plans import maintenance, upkeep
from tripmill.queries.common import CALENDAR_EXPRS, TRIP_COLUMN_LIST, TRIP_FIELD_LIST
from tripmill.sources.store import write_store
from tripmill.sources.tables import read_input
from tripmill.sources.tableset import TableSet
from tripmill.workspace import new_scratch_path

EXPIRY_DATE = "2024-07-29"


def _create_scratch_store(spark: SparkSession) -> TableSet:
    return TableSet(spark, new_scratch_path(spark, "store"))


def compact_duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the store with one row per trip and flag trips with conflicting duplicates."""
    return upkeep.compact_duplicates(
        _create_scratch_store(spark), read_input(spark, data_dir, "trips")
    )


COMPACT_DUPLICATE_TRIPS_SQL = f"""
SELECT _id, {TRIP_COLUMN_LIST}, count(*) OVER same_trip AS copies,
    count(DISTINCT ({TRIP_FIELD_LIST})) OVER same_trip > 1 AS conflicting
FROM trips
WINDOW same_trip AS (PARTITION BY trip_id, CASE WHEN trip_id IS NULL THEN _id END)
QUALIFY _id = max(_id) OVER same_trip
"""


def repair_calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the store with recomputed hour, day of week and date, and return the corrected trips."""
    return upkeep.repair_calendar(
        _create_scratch_store(spark), read_input(spark, data_dir, "trips")
    )


REPAIR_CALENDAR_COLUMNS_SQL = f"""
SELECT _id, due.hour, due.day_of_week, due.date, trips.date AS stored_date, concat_ws(',',
    CASE WHEN trips.hour IS DISTINCT FROM due.hour THEN 'hour' END,
    CASE WHEN trips.day_of_week IS DISTINCT FROM due.day_of_week THEN 'day_of_week' END,
    CASE WHEN trips.date IS DISTINCT FROM due.date THEN 'date' END) AS wrong_columns
FROM trips JOIN (SELECT _id, {CALENDAR_EXPRS} FROM trips WHERE "timestamp" IS NOT NULL) AS due USING (_id)
WHERE wrong_columns <> ''
"""


def standardize_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the store with the canonical city names from `service_zones` and report every spelling found."""
    trips = read_input(spark, data_dir, "trips")
    zones = read_input(spark, data_dir, "service_zones")
    return upkeep.standardize_cities(_create_scratch_store(spark), trips, zones)


STANDARDIZE_CITY_NAMES_SQL = """
WITH matched AS (
    SELECT seen.city, trip_count, first(served.city ORDER BY served.city <> seen.city, served.city) AS standard_city
    FROM (SELECT city, count(*) AS trip_count FROM trips GROUP BY city) AS seen
    LEFT JOIN service_zones AS served
        ON lower(nfc_normalize(trim(seen.city, ' '))) = lower(nfc_normalize(trim(served.city, ' ')))
    GROUP BY ALL)
SELECT city,
    CASE WHEN city = standard_city THEN 'listed' WHEN standard_city IS NULL THEN 'unknown'
         ELSE 'respelled' END AS status,
    standard_city, trip_count,
    (sum(trip_count) FILTER (standard_city IS NOT NULL) OVER (PARTITION BY standard_city))::BIGINT
        AS standard_count
FROM matched
"""


def expire_old_trips(
    spark: SparkSession, data_dir: str, as_of: str = EXPIRY_DATE
) -> DataFrame:
    """Archive trips older than 365 days and summarize retained and archived trips per city."""
    tables = write_store(
        read_input(spark, data_dir, "trips"), new_scratch_path(spark, "store")
    )
    upkeep.expire_trips(tables, as_of)
    return upkeep.summarize_retention_by_city(tables)


EXPIRE_OLD_TRIPS_SQL = f"""
SELECT city, count(*) FILTER (expired IS NOT TRUE) AS kept_trips, count(*) FILTER (expired) AS archived_trips,
    min("timestamp") FILTER (NOT expired) AS oldest_kept, max("timestamp") FILTER (expired) AS newest_archived
FROM (SELECT *, "timestamp" < DATE '{EXPIRY_DATE}' - 365 AS expired FROM trips) GROUP BY city
"""


def maintain_and_republish(
    spark: SparkSession, data_dir: str, as_of: str = EXPIRY_DATE
) -> DataFrame:
    """Run all store maintenance, rebuild the counters, republish the results, and report row counts per city."""
    tables = write_store(
        read_input(spark, data_dir, "trips"), new_scratch_path(spark, "store")
    )
    results_dir = new_scratch_path(spark, "results")
    maintenance.run_maintenance(
        tables, read_input(spark, data_dir, "service_zones"), as_of, results_dir
    )
    return maintenance.build_maintenance_report(tables, results_dir)


MAINTAIN_AND_REPUBLISH_SQL = f"""
WITH tidied AS (
    SELECT coalesce(standard_city, trips.city) AS city, zone_start,
        coalesce(hour("timestamp"), hour) AS due_hour, coalesce(dayname("timestamp"), day_of_week) AS due_weekday,
        coalesce(strftime("timestamp", '%Y-%m-%d'), date) AS due_date,
        CASE WHEN trip_id IS NOT NULL AND _id < max(_id) OVER (PARTITION BY trip_id) THEN 'removed'
             WHEN "timestamp" < DATE '{EXPIRY_DATE}' - 365 THEN 'archived' ELSE 'kept' END AS fate
    FROM trips LEFT JOIN ({STANDARDIZE_CITY_NAMES_SQL}) AS spellings ON spellings.city = trips.city)
SELECT city, count(*) FILTER (fate = 'removed') AS removed_copies,
    count(*) FILTER (fate = 'archived') AS archived_trips, count(*) FILTER (fate = 'kept') AS kept_trips,
    count(DISTINCT [due_date, due_hour::VARCHAR]) FILTER (fate = 'kept') AS hour_rows,
    count(DISTINCT [zone_start]) FILTER (fate = 'kept') AS zone_rows,
    count(DISTINCT [due_weekday]) FILTER (fate = 'kept') AS weekday_rows, kept_trips AS published_trips
FROM tidied GROUP BY city
"""


def profile_trip_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, distinct and out-of-domain values in each column of the store."""
    trips = read_input(spark, data_dir, "trips")
    zones = read_input(spark, data_dir, "service_zones")
    return quality.profile_columns(trips, zones)


_DOMAIN_CHECKS = {
    "trip_id": f"regexp_full_match(entry, '{UUID_PATTERN}')",
    "user_id": f"regexp_full_match(entry, '{UUID_PATTERN}')",
    "city": "entry IN (SELECT city FROM service_zones)",
    "zone_start": "entry IN (SELECT zone FROM service_zones)",
    "zone_end": "entry IN (SELECT zone FROM service_zones)",
    "distance_km": "entry BETWEEN 0.5 AND 50",
    "price_eur": "entry BETWEEN 1 AND 25",
    "timestamp": "true",
    "hour": "entry BETWEEN 0 AND 23",
    "day_of_week": f"entry IN {WEEKDAYS}",
    "date": "strftime(try_cast(entry AS DATE), '%Y-%m-%d') = entry AND length(entry) = 10",
}
PROFILE_TRIP_STORE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count(entry) AS null_count,
    count(DISTINCT entry) AS distinct_count, count(entry) FILTER (({predicate}) IS NOT TRUE) AS invalid_count
FROM (SELECT "{column}" AS entry FROM trips)"""
    for column, predicate in _DOMAIN_CHECKS.items()
)
