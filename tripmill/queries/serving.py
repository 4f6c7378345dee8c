"""Serving queries for the API and the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators import aggregates, dashboard, requests
from tripmill.plans import publishing
from tripmill.queries.common import (
    TRIP_COLUMN_LIST,
    LISTING_ORDER,
    city_stats_sql,
    decimal_mean_sql,
)
from tripmill.sources.tables import read_input
from tripmill.workspace import new_scratch_path

_SELECTED_TRIPS = """(
    SELECT '' AS selection, * FROM trips UNION ALL SELECT city AS selection, * FROM trips WHERE city <> '')"""


def serve_stats_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build responses to all logged requests for daily or hourly trip counts."""
    request_log = read_input(spark, data_dir, "api_requests")
    trips = read_input(spark, data_dir, "trips")
    return requests.answer_stats_requests(request_log, trips)


SERVE_STATS_REQUESTS_SQL = f"""
WITH asked AS (
    SELECT endpoint, coalesce(city, '') AS city_filter, count(DISTINCT request_id) AS request_count
    FROM api_requests WHERE endpoint IN ('/stats/daily', '/stats/hourly') GROUP BY ALL)
SELECT endpoint, city_filter,
    CASE WHEN endpoint = '/stats/daily' THEN date END AS date,
    CASE WHEN endpoint = '/stats/hourly' THEN hour END AS hour,
    count(*) AS trip_count, request_count
FROM asked JOIN {_SELECTED_TRIPS} ON selection = city_filter GROUP BY ALL
"""


def serve_overview_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build responses to all logged requests for city statistics, weekday activity and the city list."""
    request_log = read_input(spark, data_dir, "api_requests")
    trips = read_input(spark, data_dir, "trips")
    results_dir = new_scratch_path(spark, "results")
    publishing.publish_results(
        trips, results_dir, publishing.OVERVIEW_ENDPOINTS.values()
    )
    return publishing.answer_overview_requests(request_log, trips, results_dir)


SERVE_OVERVIEW_REQUESTS_SQL = f"""
SELECT endpoint, city, day_of_week, position, avg_distance, trip_count, request_count FROM (
    SELECT '/stats/cities' AS endpoint, *,
        row_number() OVER (ORDER BY avg_distance DESC NULLS LAST, city NULLS FIRST) AS position
    FROM {city_stats_sql()}
    UNION ALL BY NAME
    SELECT '/stats/weekday' AS endpoint, city, day_of_week, count(*) AS trip_count,
        row_number() OVER (ORDER BY city DESC NULLS LAST, count(*) DESC, day_of_week NULLS FIRST) AS position
    FROM trips GROUP BY city, day_of_week
    UNION ALL BY NAME
    SELECT DISTINCT '/cities' AS endpoint, city FROM trips)
JOIN (SELECT endpoint, count(DISTINCT request_id) AS request_count FROM api_requests GROUP BY ALL) USING (endpoint)
"""


def serve_zone_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build responses to all logged requests for the top zones."""
    request_log = read_input(spark, data_dir, "api_requests")
    trips = read_input(spark, data_dir, "trips")
    return requests.answer_zone_requests(request_log, trips)


SERVE_ZONE_REQUESTS_SQL = """
WITH asked AS (
    SELECT coalesce(row_limit, 10) AS row_limit, count(DISTINCT request_id) AS request_count
    FROM api_requests WHERE endpoint = '/top-zones' GROUP BY 1),
ranked AS (
    SELECT zone_start AS zone, count(*) AS trip_count,
        row_number() OVER (ORDER BY count(*) DESC, zone_start NULLS FIRST) AS place
    FROM trips GROUP BY zone_start)
SELECT row_limit, coalesce(place, 0)::INT AS position,
    CASE WHEN row_limit < 0 THEN 'bad_limit' WHEN place IS NULL THEN 'empty' ELSE 'ok' END AS status,
    zone, trip_count, request_count
FROM asked LEFT JOIN ranked ON place <= row_limit
"""


def serve_trip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build responses to all logged requests for trip listings."""
    request_log = read_input(spark, data_dir, "api_requests")
    trips = read_input(spark, data_dir, "trips")
    return requests.answer_trip_requests(request_log, trips)


SERVE_TRIP_REQUESTS_SQL = f"""
WITH asked AS (
    SELECT DISTINCT request_id, coalesce(city, '') AS selection, coalesce(date, '') AS wanted_date,
        coalesce(row_limit, 100) AS row_limit
    FROM api_requests WHERE endpoint = '/trips'),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY selection, wanted_date ORDER BY {LISTING_ORDER}) AS place
    FROM (SELECT '' AS wanted_date, * FROM {_SELECTED_TRIPS}
          UNION ALL SELECT date AS wanted_date, * FROM {_SELECTED_TRIPS} WHERE date <> '')
    QUALIFY place <= 1000)
SELECT request_id, coalesce(place, 0)::INT AS position,
    CASE WHEN row_limit NOT BETWEEN 1 AND 1000 THEN 'bad_limit'
         WHEN place IS NULL THEN 'empty' ELSE 'ok' END AS status,
    {TRIP_COLUMN_LIST}
FROM asked LEFT JOIN ranked
    ON asked.selection = ranked.selection AND asked.wanted_date = ranked.wanted_date
    AND place <= CASE WHEN row_limit <= 1000 THEN row_limit END
"""


def headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total trips, city count, the mean of per-city mean distances, and the top city by trips and distance."""
    return dashboard.headline_figures(
        aggregates.compute_city_stats(read_input(spark, data_dir, "trips"))
    )


HEADLINE_FIGURES_SQL = f"""
SELECT coalesce(sum(trip_count), 0)::BIGINT AS total_trips, count(*) AS city_count,
    coalesce({decimal_mean_sql("cities.avg_distance", places=1)}, 0) AS avg_distance,
    first(city ORDER BY trip_count DESC, city) FILTER (city IS NOT NULL) AS top_city,
    first(city ORDER BY cities.avg_distance DESC, city)
        FILTER (city IS NOT NULL AND cities.avg_distance IS NOT NULL) AS longest_city
FROM {city_stats_sql()} AS cities
"""


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five dashboard KPIs for each option in the city filter."""
    return dashboard.build_dashboard_summary(read_input(spark, data_dir, "trips"))


DASHBOARD_SUMMARY_SQL = f"""
WITH hourly AS (
    SELECT selection, hour, count(*) AS trip_count FROM {_SELECTED_TRIPS} GROUP BY ALL
    UNION ALL SELECT '', NULL, 0),
peaks AS (
    SELECT selection, first(hour ORDER BY trip_count DESC, hour DESC) FILTER (hour IS NOT NULL) AS peak_hour,
        (SELECT figures FROM ({HEADLINE_FIGURES_SQL}) AS figures) AS common
    FROM hourly GROUP BY selection)
SELECT selection, common.total_trips, common.city_count, common.avg_distance, peak_hour, common.top_city
FROM peaks
"""


def dashboard_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for the daily, hourly, city and zone charts."""
    return dashboard.build_dashboard_charts(read_input(spark, data_dir, "trips"))


DASHBOARD_CHARTS_SQL = f"""
WITH days AS (
    SELECT selection, date, count(*) AS trip_count FROM {_SELECTED_TRIPS} WHERE date IS NOT NULL
    GROUP BY selection, date QUALIFY row_number() OVER (PARTITION BY selection ORDER BY date DESC) <= 30),
zones AS (
    SELECT zone_start, count(*) AS trip_count,
        row_number() OVER (ORDER BY count(*) DESC, zone_start NULLS FIRST)::INT AS position
    FROM trips GROUP BY zone_start QUALIFY position <= 10)
SELECT selection, 'daily' AS chart, row_number() OVER (PARTITION BY selection ORDER BY date)::INT AS position,
    date AS label, trip_count, NULL::DOUBLE AS measure
FROM days
UNION ALL
SELECT selection, 'hourly', row_number() OVER (PARTITION BY selection ORDER BY hour)::INT,
    hour::VARCHAR, count(*), NULL
FROM {_SELECTED_TRIPS} WHERE hour IS NOT NULL GROUP BY selection, hour
UNION ALL
SELECT '', 'cities', row_number() OVER (ORDER BY avg_distance DESC NULLS LAST, city NULLS FIRST)::INT,
    city, trip_count, avg_distance
FROM {city_stats_sql()}
UNION ALL
SELECT '', 'zones', position, zone_start, trip_count, trip_count / sum(trip_count) OVER () FROM zones
"""
