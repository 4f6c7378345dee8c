"""Queries that run a streaming job over all available feed data and return its output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripmill.plans.loading import compare_totals_by_day
from tripmill.queries.common import (
    FEED_TRIPS,
    TRIP_FIELD_LIST,
    LATEST_MESSAGES,
    city_stats_sql,
)
from tripmill.queries.loading import VALIDATE_TRIP_FEED_SQL
from tripmill.sources.revisions import read_current_rows
from tripmill.sources.store import HOUR_COUNTERS, ZONE_COUNTERS
from tripmill.sources.tables import input_path, read_input
from tripmill.sources.tableset import TableSet
from tripmill.streaming import board, corrections, counters, ingest, sessions
from tripmill.streaming.runner import read_feed_stream
from tripmill.workspace import new_scratch_path


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, job: Callable[[DataFrame, str], StreamingQuery]
) -> TableSet:
    output_dir = new_scratch_path(spark, "stream")
    job(
        read_feed_stream(spark, input_path(data_dir, "trip_feed")), output_dir
    ).awaitTermination()
    return TableSet(spark, output_dir)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest trips into the store and both counter tables, then reconcile their totals by day."""
    return compare_totals_by_day(
        _run_stream_to_completion(spark, data_dir, ingest.ingest_trips)
    )


_TOTALS_COMPARISON_BY_DAY = """
SELECT city, date, count(*) AS stored_trips, count(DISTINCT [hour]) AS hour_rows, count(*) AS hour_total,
    (sum(count(*)) OVER (PARTITION BY city))::BIGINT AS city_zone_total
FROM ingested GROUP BY city, date
"""
STREAM_INGEST_SQL = f"WITH ingested AS {FEED_TRIPS} {_TOTALS_COMPARISON_BY_DAY}"


def stream_validated_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each valid message once, quarantine invalid ones, and reconcile the store and counters by day."""
    job = partial(
        ingest.ingest_valid_trips,
        service_zones=read_input(spark, data_dir, "service_zones"),
    )
    return compare_totals_by_day(_run_stream_to_completion(spark, data_dir, job))


STREAM_VALIDATED_INGEST_SQL = f"""
WITH ingested AS (
    SELECT DISTINCT message_id, city, date, hour
    FROM {FEED_TRIPS} JOIN ({VALIDATE_TRIP_FEED_SQL}) USING (message_id) WHERE accepted)
{_TOTALS_COMPARISON_BY_DAY}"""


def stream_hour_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of trips per city, date and hour."""
    return _run_stream_to_completion(spark, data_dir, counters.keep_hour_counters).read(
        HOUR_COUNTERS
    )


STREAM_HOUR_COUNTERS_SQL = (
    f"SELECT city, date, hour, count(*) AS trip_count FROM {FEED_TRIPS} GROUP BY ALL"
)


def stream_zone_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of departures per city and zone."""
    return _run_stream_to_completion(spark, data_dir, counters.keep_zone_counters).read(
        ZONE_COUNTERS
    )


STREAM_ZONE_COUNTERS_SQL = "SELECT city, zone_start AS zone, count(*) AS trip_count FROM trip_feed GROUP BY ALL"


def stream_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per city in one-hour sliding windows that start every 15 minutes."""
    return _run_stream_to_completion(
        spark, data_dir, counters.keep_sliding_demand
    ).read(counters.SLIDING_DEMAND)


STREAM_SLIDING_DEMAND_SQL = """
SELECT city, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS trip_count
FROM (SELECT city, time_bucket(INTERVAL 15 MINUTE, "timestamp") - to_minutes(unnest([0, 15, 30, 45]))
          AS window_start
      FROM trip_feed WHERE "timestamp" IS NOT NULL)
GROUP BY city, window_start
"""


def stream_corrected_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts that deduplicate resent trips and count corrected trips under their latest values."""
    return _run_stream_to_completion(
        spark, data_dir, corrections.keep_corrected_counters
    ).read(corrections.CORRECTED_COUNTERS)


STREAM_CORRECTED_COUNTERS_SQL = f"""
SELECT city, zone_start AS zone, date, hour, count(*) AS trip_count FROM {LATEST_MESSAGES} GROUP BY ALL
"""


def stream_city_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a leaderboard with each city's trip count, mean distance, peak hour, top zone and rank."""
    return _run_stream_to_completion(spark, data_dir, board.keep_city_board).read(
        board.LEADERBOARD
    )


STREAM_CITY_BOARD_SQL = f"""
SELECT city, trip_count, avg_distance,
    (SELECT hour FROM {FEED_TRIPS} AS own WHERE own.city IS NOT DISTINCT FROM cities.city AND hour IS NOT NULL
     GROUP BY hour ORDER BY count(*) DESC, hour DESC LIMIT 1) AS peak_hour,
    (SELECT zone_start FROM trip_feed AS own
     WHERE own.city IS NOT DISTINCT FROM cities.city AND zone_start IS NOT NULL
     GROUP BY zone_start ORDER BY count(*) DESC, zone_start LIMIT 1) AS top_zone,
    row_number() OVER (ORDER BY trip_count DESC, city NULLS FIRST)::INT AS position
FROM {city_stats_sql("trip_feed")} AS cities
"""


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once feed into a table with one row per message."""
    return _run_stream_to_completion(spark, data_dir, ingest.drop_redeliveries).read(
        ingest.MESSAGES
    )


STREAM_DROP_REDELIVERIES_SQL = (
    f"SELECT DISTINCT message_id, received_at, {TRIP_FIELD_LIST} FROM trip_feed"
)


def stream_late_trip_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route late-arriving trips to a backfill table and return feed delay metrics per city and day."""
    return _run_stream_to_completion(spark, data_dir, ingest.split_late_trips).read(
        ingest.FEED_DELAYS
    )


STREAM_LATE_TRIP_SPLIT_SQL = """
SELECT city, strftime(received_at, '%Y-%m-%d') AS received_date,
    count(*) FILTER (delay BETWEEN 0 AND 7200) AS on_time_rows, count(*) FILTER (delay > 7200) AS late_rows,
    count(*) FILTER (delay < 0) AS early_rows, count(*) FILTER (delay IS NULL) AS undated_rows,
    max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us("timestamp")) / 1e6 AS delay FROM trip_feed)
GROUP BY ALL
"""


def stream_rider_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each rider's departures with a one-hour inactivity gap."""
    return read_current_rows(
        _run_stream_to_completion(spark, data_dir, sessions.keep_rider_sessions),
        sessions.SESSIONS,
    )


STREAM_RIDER_SESSIONS_SQL = """
WITH marked AS (
    SELECT user_id, "timestamp" AS departure,
        (departure < lag(departure) OVER (PARTITION BY user_id ORDER BY departure) + INTERVAL 60 MINUTE)
            IS NOT TRUE AS opens
    FROM trip_feed WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT user_id, min(departure) AS first_departure, max(departure) AS last_departure, count(*) AS trip_count
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY departure) AS session FROM marked)
GROUP BY user_id, session
"""
