"""Queries for the hour and zone counters."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators import counters
from tripmill.operators.trips import with_calendar
from tripmill.plans import counting
from tripmill.queries.common import FEED_TRIPS
from tripmill.sources.store import HOUR_COUNTERS, ZONE_COUNTERS
from tripmill.sources.tables import read_input
from tripmill.sources.tableset import Table, TableSet
from tripmill.workspace import new_scratch_path


def city_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored trips per city, date and hour."""
    return counters.city_hour_counts(read_input(spark, data_dir, "trips"))


CITY_HOUR_COUNTS_SQL = (
    "SELECT city, date, hour, count(*) AS trip_count FROM trips GROUP BY ALL"
)


def city_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored trips per city and departure zone."""
    return counters.city_zone_counts(read_input(spark, data_dir, "trips"))


CITY_ZONE_COUNTS_SQL = (
    "SELECT city, zone_start AS zone, count(*) AS trip_count FROM trips GROUP BY ALL"
)


def _merge_feed(
    counter_table: Table, prior_counts: DataFrame, feed: DataFrame, num_batches: int
) -> DataFrame:
    tables = TableSet(
        prior_counts.sparkSession,
        new_scratch_path(prior_counts.sparkSession, "counters"),
    )
    counting.add_counts(tables, counter_table, prior_counts, "opening")
    counting.apply_backlog(tables, counter_table, feed, num_batches)
    return counters.align_counters(
        list(counter_table.keys),
        prior_count=prior_counts,
        trip_count=tables.read(counter_table),
    )


def merge_hour_counters(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Merge the feed into the prior hour counters in batches."""
    prior_counts = read_input(spark, data_dir, "prior_hour_counts")
    feed = read_input(spark, data_dir, "trip_feed")
    return _merge_feed(HOUR_COUNTERS, prior_counts, feed, num_batches)


MERGE_HOUR_COUNTERS_SQL = f"""
SELECT city, date, hour, sum(opening)::BIGINT AS prior_count, sum(opening + added)::BIGINT AS trip_count
FROM (SELECT city, date, hour, trip_count AS opening, 0 AS added FROM prior_hour_counts
      UNION ALL SELECT city, date, hour, 0, 1 FROM {FEED_TRIPS})
GROUP BY ALL
"""


def merge_zone_counters(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Merge the feed into the prior zone counters in batches."""
    prior_counts = read_input(spark, data_dir, "prior_zone_counts")
    feed = read_input(spark, data_dir, "trip_feed")
    return _merge_feed(ZONE_COUNTERS, prior_counts, feed, num_batches)


MERGE_ZONE_COUNTERS_SQL = """
SELECT city, zone, sum(opening)::BIGINT AS prior_count, sum(opening + added)::BIGINT AS trip_count
FROM (SELECT city, zone, trip_count AS opening, 0 AS added FROM prior_zone_counts
      UNION ALL SELECT city, zone_start, 0, 1 FROM trip_feed)
GROUP BY ALL
"""


def replay_counter_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore both counter tables from the log of increments and truncations."""
    tables = TableSet(spark, new_scratch_path(spark, "counters"))
    return counting.restore_from_log(tables, read_input(spark, data_dir, "counter_log"))


REPLAY_COUNTER_LOG_SQL = """
SELECT counter_name, city,
    CASE WHEN counter_name = 'trips_by_hour' THEN date END AS date,
    CASE WHEN counter_name = 'trips_by_hour' THEN hour END AS hour,
    CASE WHEN counter_name = 'trips_by_zone' THEN zone END AS zone,
    count(*) AS trip_count, max(logged_at) AS last_update
FROM (SELECT *, max(logged_at) FILTER (entry_kind = 'truncate') OVER (PARTITION BY counter_name) AS emptied_at
      FROM counter_log WHERE counter_name IN ('trips_by_hour', 'trips_by_zone'))
WHERE entry_kind = 'increment' AND (emptied_at IS NULL OR logged_at > emptied_at)
GROUP BY ALL
"""


def reconcile_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the logged counters that drifted from the feed, and write the corrected counts."""
    logged_counts = counters.replay_log(read_input(spark, data_dir, "counter_log"))
    trips = with_calendar(read_input(spark, data_dir, "trip_feed"))
    return counting.reconcile_counter_tables(
        TableSet(spark, new_scratch_path(spark, "counters")), logged_counts, trips
    )


RECONCILE_COUNTERS_SQL = f"""
SELECT counter_name, city, date, hour, zone, sum(logged)::BIGINT AS counted, sum(due)::BIGINT AS expected,
    sum(due - logged)::BIGINT AS adjustment
FROM (SELECT counter_name, city, date, hour, zone, trip_count AS logged, 0 AS due
      FROM ({REPLAY_COUNTER_LOG_SQL})
      UNION ALL SELECT 'trips_by_hour', city, date, hour, NULL, 0, 1 FROM {FEED_TRIPS}
      UNION ALL SELECT 'trips_by_zone', city, NULL, NULL, zone_start, 0, 1 FROM trip_feed)
GROUP BY ALL HAVING adjustment <> 0
"""


def counter_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the counters from the stored trips and prior counts, and roll them up to coarser levels."""
    tables = TableSet(spark, new_scratch_path(spark, "counters"))
    prior_counts = {
        HOUR_COUNTERS: read_input(spark, data_dir, "prior_hour_counts"),
        ZONE_COUNTERS: read_input(spark, data_dir, "prior_zone_counts"),
    }
    counting.rebuild(tables, read_input(spark, data_dir, "trips"), prior_counts)
    return counters.roll_up_counters(
        tables.read(HOUR_COUNTERS), tables.read(ZONE_COUNTERS)
    )


COUNTER_ROLLUPS_SQL = f"""
WITH hours AS (SELECT * FROM prior_hour_counts UNION ALL BY NAME {CITY_HOUR_COUNTS_SQL}),
zones AS (SELECT * FROM prior_zone_counts UNION ALL BY NAME {CITY_ZONE_COUNTS_SQL})
SELECT 'date' AS level, city, date AS label, sum(trip_count)::BIGINT AS trip_count FROM hours GROUP BY city, date
UNION ALL SELECT 'hour', city, hour::VARCHAR, sum(trip_count)::BIGINT FROM hours GROUP BY city, hour
UNION ALL SELECT 'city', city, NULL, sum(trip_count)::BIGINT FROM zones GROUP BY city
UNION ALL SELECT 'zone', NULL, zone, sum(trip_count)::BIGINT FROM zones GROUP BY zone
"""
