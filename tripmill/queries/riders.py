"""Rider profile, journey and retention queries."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators import riders
from tripmill.queries.common import DEDUPLICATED_TRIPS
from tripmill.sources.tables import read_input


def rider_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rider's activity metrics and most frequent departure city and zone."""
    return riders.rider_profiles(read_input(spark, data_dir, "trips"))


RIDER_PROFILES_SQL = """
WITH usual AS (
    SELECT user_id, city AS usual_city, zone_start AS usual_zone
    FROM trips WHERE city IS NOT NULL AND zone_start IS NOT NULL GROUP BY user_id, city, zone_start
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, city, zone_start) = 1)
SELECT user_id, count(*) AS trip_count, count(DISTINCT "timestamp"::DATE) AS active_days,
    min("timestamp") AS first_trip, max("timestamp") AS last_trip,
    coalesce(sum(distance_km) FILTER (distance_km BETWEEN 0.5 AND 50), 0) AS total_km, usual_city, usual_zone
FROM trips LEFT JOIN usual USING (user_id) WHERE user_id IS NOT NULL GROUP BY ALL
"""


def rider_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each rider's connecting trips into journeys from first origin to final destination."""
    return riders.build_rider_journeys(read_input(spark, data_dir, "trips"))


RIDER_JOURNEYS_SQL = f"""
WITH marked AS (
    SELECT *, row_number() OVER in_order AS leg,
        (city = lag(city) OVER in_order AND zone_start = lag(zone_end) OVER in_order
            AND "timestamp" <= lag("timestamp") OVER in_order + INTERVAL 60 MINUTE) IS NOT TRUE AS opens
    FROM {DEDUPLICATED_TRIPS} WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY "timestamp", _id))
SELECT first(_id ORDER BY leg) AS journey_id, user_id, city, first(zone_start ORDER BY leg) AS origin,
    last(zone_end ORDER BY leg) AS destination, min("timestamp") AS first_departure,
    max("timestamp") AS last_departure, count(*) AS legs
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY leg) AS journey FROM marked)
GROUP BY user_id, city, journey
"""


def rider_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly rider retention, with cohorts defined by the month of the first trip."""
    return riders.compute_rider_retention(read_input(spark, data_dir, "trips"))


RIDER_RETENTION_SQL = """
WITH active AS (
    SELECT user_id, date_trunc('month', "timestamp") AS period, min(period) OVER (PARTITION BY user_id) AS cohort
    FROM trips WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
sizes AS (SELECT cohort, count(DISTINCT user_id) AS cohort_size FROM active GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, period)::INT AS months_since,
    count(DISTINCT user_id) AS active_riders, cohort_size, active_riders / cohort_size AS retention
FROM active JOIN sizes USING (cohort) GROUP BY cohort, period, cohort_size
"""
