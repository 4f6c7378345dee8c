"""Queries that publish and audit the five standard results."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators.grouping import union_all
from tripmill.operators.trips import with_calendar
from tripmill.plans import publishing
from tripmill.queries.common import (
    FEED_TRIPS,
    STORE_AND_FEED,
    city_stats_sql,
    decimal_mean_sql,
    most_frequent_sql,
)
from tripmill.sources.tables import read_input
from tripmill.workspace import new_scratch_path


def _standard_results_sql(source: str) -> str:
    return f"""(
    SELECT result, date, hour, city, zone, day_of_week, avg_distance, trip_count FROM (
        SELECT 'daily' AS result, date, count(*) AS trip_count FROM {source} GROUP BY date
        UNION ALL BY NAME
        SELECT 'rush_hours' AS result, hour, count(*) AS trip_count FROM {source} GROUP BY hour
        UNION ALL BY NAME
        SELECT 'avg_distance' AS result, * FROM {city_stats_sql(source)}
        UNION ALL BY NAME
        SELECT 'top_zones' AS result, zone_start AS zone, count(*) AS trip_count FROM {source} GROUP BY zone
        UNION ALL BY NAME
        SELECT 'by_day_of_week' AS result, city, day_of_week, count(*) AS trip_count
        FROM {source} GROUP BY city, day_of_week))"""


def batch_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five standard results as ordered JSON arrays and read them back, one row per element."""
    results_dir = new_scratch_path(spark, "results")
    publishing.publish_results(read_input(spark, data_dir, "trips"), results_dir)
    return publishing.read_published_results(spark, results_dir)


BATCH_ANALYTICS_SQL = f"""
SELECT result,
    row_number() OVER (PARTITION BY result ORDER BY
        CASE WHEN result = 'by_day_of_week' THEN city END DESC NULLS LAST,
        CASE WHEN result IN ('by_day_of_week', 'top_zones') THEN trip_count END DESC,
        avg_distance DESC NULLS LAST, date NULLS FIRST, hour NULLS FIRST, city NULLS FIRST,
        zone NULLS FIRST, day_of_week NULLS FIRST) AS position,
    * EXCLUDE (result)
FROM {_standard_results_sql("trips")}
"""


def load_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, publish the five results, and compute the dashboard KPIs from the published files."""
    feed = read_input(spark, data_dir, "trip_feed")
    return publishing.load_to_dashboard(
        feed, new_scratch_path(spark, "dashboard"), run="first"
    )


LOAD_TO_DASHBOARD_SQL = f"""
SELECT coalesce(sum(trip_count), 0)::BIGINT AS total_trips, count(*) AS city_count,
    coalesce({decimal_mean_sql("cities.avg_distance", places=1)}, 0) AS avg_distance,
    {most_frequent_sql("hour", FEED_TRIPS, ties="DESC")} AS peak_hour,
    {most_frequent_sql("city", "trip_feed")} AS top_city,
    {most_frequent_sql("zone_start", "trip_feed")} AS top_zone,
    first(city ORDER BY cities.avg_distance DESC, city)
        FILTER (city IS NOT NULL AND cities.avg_distance IS NOT NULL) AS longest_city,
    (SELECT max(date) FROM {FEED_TRIPS}) AS latest_date
FROM {city_stats_sql("trip_feed")} AS cities
"""


def refresh_results_incrementally(
    spark: SparkSession, data_dir: str, increments: int = 2
) -> DataFrame:
    """Publish the five results from the store, then refresh them incrementally from the feed."""
    state_dir = new_scratch_path(spark, "totals")
    results_dir = new_scratch_path(spark, "results")
    publishing.refresh_results(
        read_input(spark, data_dir, "trips"), "history", state_dir, results_dir
    )
    publishing.refresh_from_backlog(
        read_input(spark, data_dir, "trip_feed"), state_dir, results_dir, increments
    )
    return publishing.read_published_results(spark, results_dir).drop("position")


REFRESH_RESULTS_INCREMENTALLY_SQL = (
    f"SELECT * FROM {_standard_results_sql(STORE_AND_FEED)}"
)


def stale_result_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish results from the store and report the rows that are stale or missing once the feed is added."""
    trips = read_input(spark, data_dir, "trips")
    results_dir = new_scratch_path(spark, "results")
    publishing.publish_results(trips, results_dir, ["daily", "avg_distance"])
    live_trips = union_all(
        trips, with_calendar(read_input(spark, data_dir, "trip_feed"))
    )
    return publishing.audit_results(live_trips, results_dir)


STALE_RESULT_AUDIT_SQL = f"""
SELECT live.result, coalesce(live.date, live.city) AS label,
    CASE WHEN stored.result IS NULL THEN 'missing' ELSE 'changed' END AS state,
    stored.trip_count AS stored_count, live.trip_count AS live_count,
    stored.avg_distance AS stored_mean, live.avg_distance AS live_mean
FROM {_standard_results_sql(STORE_AND_FEED)} AS live
LEFT JOIN {_standard_results_sql("trips")} AS stored ON stored.result = live.result
    AND coalesce(stored.date, stored.city) IS NOT DISTINCT FROM coalesce(live.date, live.city)
WHERE live.result IN ('daily', 'avg_distance')
    AND (stored.trip_count IS DISTINCT FROM live.trip_count
         OR stored.avg_distance IS DISTINCT FROM live.avg_distance)
"""
