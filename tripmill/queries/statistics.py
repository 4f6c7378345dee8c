"""Statistics and listings computed on demand from the trip data."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators import aggregates, dashboard
from tripmill.operators import trips as whole_trips
from tripmill.operators.aggregates import RESULT_SPECS
from tripmill.queries.common import (
    CALENDAR_EXPRS,
    TRIP_COLUMN_LIST,
    FEATURED_CITY,
    FEATURED_DATE,
    TRIP_FIELD_LIST,
    LISTING_ORDER,
    city_stats_sql,
    most_frequent_sql,
)
from tripmill.sources.tables import read_input


def add_calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the departure hour, day of week and date to the trips in the feed."""
    return whole_trips.with_calendar(read_input(spark, data_dir, "trip_feed")).drop(
        "received_at"
    )


ADD_CALENDAR_COLUMNS_SQL = (
    f"SELECT message_id, {TRIP_FIELD_LIST}, {CALENDAR_EXPRS} FROM trip_feed"
)


def count_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored trips."""
    return aggregates.count_trips(read_input(spark, data_dir, "trips"))


COUNT_TRIPS_SQL = "SELECT count(*) AS trip_count FROM trips"


def distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct city names in the trips, without normalizing their spelling."""
    return aggregates.get_distinct_cities(read_input(spark, data_dir, "trips"))


DISTINCT_CITIES_SQL = "SELECT DISTINCT city FROM trips"


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per date across all cities, oldest first."""
    return RESULT_SPECS["daily"].ordered(
        aggregates.daily_counts(read_input(spark, data_dir, "trips"))
    )


DAILY_COUNTS_SQL = "SELECT date, count(*) AS trip_count FROM trips GROUP BY date"


def daily_counts_city(
    spark: SparkSession, data_dir: str, city: str = FEATURED_CITY
) -> DataFrame:
    """Count trips per date for one city, oldest first."""
    return RESULT_SPECS["daily"].ordered(
        aggregates.daily_counts(read_input(spark, data_dir, "trips"), city)
    )


DAILY_COUNTS_CITY_SQL = f"SELECT date, count(*) AS trip_count FROM trips WHERE city = '{FEATURED_CITY}' GROUP BY 1"


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per hour of day across all cities, ordered by hour."""
    return RESULT_SPECS["rush_hours"].ordered(
        aggregates.count_trips_by_hour(read_input(spark, data_dir, "trips"))
    )


HOURLY_COUNTS_SQL = "SELECT hour, count(*) AS trip_count FROM trips GROUP BY hour"


def hourly_counts_city(
    spark: SparkSession, data_dir: str, city: str = FEATURED_CITY
) -> DataFrame:
    """Count trips per hour of day for one city, ordered by hour."""
    return RESULT_SPECS["rush_hours"].ordered(
        aggregates.count_trips_by_hour(read_input(spark, data_dir, "trips"), city)
    )


HOURLY_COUNTS_CITY_SQL = f"SELECT hour, count(*) AS trip_count FROM trips WHERE city = '{FEATURED_CITY}' GROUP BY 1"


def peak_hour(spark: SparkSession, data_dir: str, city: str | None = None) -> DataFrame:
    """Return the hour of day with the most trips, breaking ties by the latest hour."""
    return dashboard.find_peak_hour(
        aggregates.count_trips_by_hour(read_input(spark, data_dir, "trips"), city)
    )


PEAK_HOUR_SQL = f"SELECT {most_frequent_sql('hour', 'trips', ties='DESC')} AS peak_hour"


def weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per city and day of week."""
    return aggregates.weekday_counts(read_input(spark, data_dir, "trips"))


WEEKDAY_COUNTS_SQL = (
    "SELECT city, day_of_week, count(*) AS trip_count FROM trips GROUP BY ALL"
)


def city_stats_by_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and mean distance per city, busiest first. The mean uses half-even rounding."""
    return aggregates.rank_cities(
        aggregates.compute_city_stats(
            read_input(spark, data_dir, "trips"), half_even=True
        )
    )


CITY_STATS_BY_TRIPS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY trip_count DESC, city NULLS FIRST)::INT AS position
FROM {city_stats_sql(half_even=True)}
"""


def city_stats_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and mean distance per city, ranked by mean distance descending."""
    return aggregates.rank_cities(
        aggregates.compute_city_stats(read_input(spark, data_dir, "trips")),
        by="avg_distance",
    )


CITY_STATS_BY_DISTANCE_SQL = f"""
SELECT *, row_number() OVER (ORDER BY avg_distance DESC NULLS LAST, city NULLS FIRST)::INT AS position
FROM {city_stats_sql()}
"""


def zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per zone label across all cities, busiest first."""
    return RESULT_SPECS["top_zones"].ordered(
        aggregates.count_trips_by_zone(read_input(spark, data_dir, "trips"))
    )


ZONE_COUNTS_SQL = (
    "SELECT zone_start AS zone, count(*) AS trip_count FROM trips GROUP BY zone_start"
)


def top_zones(
    spark: SparkSession, data_dir: str, limit: int = aggregates.DEFAULT_TOP_ZONES
) -> DataFrame:
    """Return the top `limit` departure zones by trip count."""
    return aggregates.top_zones(
        aggregates.count_trips_by_zone(read_input(spark, data_dir, "trips")), limit
    )


TOP_ZONES_SQL = f"""
SELECT *, row_number() OVER (ORDER BY trip_count DESC, zone NULLS FIRST)::INT AS position
FROM ({ZONE_COUNTS_SQL}) QUALIFY position <= 10
"""


def zone_shares(
    spark: SparkSession, data_dir: str, limit: int = aggregates.DEFAULT_TOP_ZONES
) -> DataFrame:
    """Return the top `limit` departure zones, each with its share of their combined trip count."""
    return dashboard.compute_zone_shares(
        aggregates.count_trips_by_zone(read_input(spark, data_dir, "trips")), limit
    )


ZONE_SHARES_SQL = (
    f"SELECT *, trip_count / sum(trip_count) OVER () AS share FROM ({TOP_ZONES_SQL})"
)


def last_days(
    spark: SparkSession,
    data_dir: str,
    city: str | None = None,
    limit: int = dashboard.CHART_DAYS,
) -> DataFrame:
    """Return daily counts for the latest `limit` dates that have trips."""
    return dashboard.last_days(
        aggregates.daily_counts(read_input(spark, data_dir, "trips"), city), limit
    )


LAST_DAYS_SQL = f"SELECT * FROM ({DAILY_COUNTS_SQL}) WHERE date IS NOT NULL ORDER BY date DESC LIMIT 30"


def filter_city_date(
    spark: SparkSession,
    data_dir: str,
    city: str | None = FEATURED_CITY,
    date: str | None = FEATURED_DATE,
) -> DataFrame:
    """Filter trips by city and date, dropping the store's `_id` key."""
    return whole_trips.drop_store_id(
        whole_trips.filter_trips(read_input(spark, data_dir, "trips"), city, date)
    )


FILTER_CITY_DATE_SQL = f"SELECT {TRIP_COLUMN_LIST} FROM trips WHERE city = '{FEATURED_CITY}' AND date = '{FEATURED_DATE}'"


def filter_city(
    spark: SparkSession, data_dir: str, city: str = FEATURED_CITY
) -> DataFrame:
    """Filter trips by city, dropping the store's `_id` key."""
    return filter_city_date(spark, data_dir, city, date=None)


FILTER_CITY_SQL = f"SELECT {TRIP_COLUMN_LIST} FROM trips WHERE city = '{FEATURED_CITY}'"


def filter_date(
    spark: SparkSession, data_dir: str, date: str = FEATURED_DATE
) -> DataFrame:
    """Filter trips by date, dropping the store's `_id` key."""
    return filter_city_date(spark, data_dir, city=None, date=date)


FILTER_DATE_SQL = f"SELECT {TRIP_COLUMN_LIST} FROM trips WHERE date = '{FEATURED_DATE}'"


def list_trips(
    spark: SparkSession,
    data_dir: str,
    city: str | None = FEATURED_CITY,
    date: str | None = None,
    limit: int = whole_trips.DEFAULT_LISTING_LIMIT,
) -> DataFrame:
    """Return the earliest `limit` trips that match the city and date filters."""
    return whole_trips.list_trips(
        read_input(spark, data_dir, "trips"), city, date, limit
    )


LIST_TRIPS_SQL = f"""
SELECT row_number() OVER (ORDER BY {LISTING_ORDER})::INT AS position, {TRIP_COLUMN_LIST}
FROM trips WHERE city = '{FEATURED_CITY}' QUALIFY position <= 100
"""
