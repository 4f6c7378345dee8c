"""Standard trip aggregations by day, hour, city, zone and weekday.

Live queries and published results share these definitions. Duplicates are counted, strings are compared
exactly, nulls form their own group and sort lowest, and groups without trips are omitted.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc
from pyspark.sql.types import StructType

from tripmill.functions.amounts import exact_mean
from tripmill.operators.grouping import (
    count_by,
    select_grouping,
    trip_count,
    compute_trip_totals,
)
from tripmill.operators.ordering import top, with_position
from tripmill.operators.trips import filter_trips
from tripmill.schemas import DOUBLE, INT, LONG, TEXT, build_schema

DEFAULT_TOP_ZONES = 10


@dataclass(frozen=True)
class ResultSpec:
    """Schema and sort order of a standard result. In `order`, a leading '-' means descending."""

    schema: StructType
    order: tuple[str, ...]

    @property
    def keys(self) -> list[str]:
        """The result's grouping keys."""
        return [
            name
            for name in self.schema.names
            if name not in ("avg_distance", "trip_count")
        ]

    def sort_columns(self) -> list[Column]:
        """Convert `order` to sort expressions for `orderBy`."""
        return [
            desc(name[1:]) if name.startswith("-") else asc(name) for name in self.order
        ]

    def ordered(self, df: DataFrame) -> DataFrame:
        """Select the result's columns and apply its sort order."""
        return df.select(self.schema.names).orderBy(*self.sort_columns())


RESULT_SPECS = {
    "daily": ResultSpec(build_schema(date=TEXT, trip_count=LONG), ("date",)),
    "rush_hours": ResultSpec(build_schema(hour=INT, trip_count=LONG), ("hour",)),
    "avg_distance": ResultSpec(
        build_schema(city=TEXT, avg_distance=DOUBLE, trip_count=LONG),
        ("-avg_distance", "city"),
    ),
    "top_zones": ResultSpec(
        build_schema(zone=TEXT, trip_count=LONG), ("-trip_count", "zone")
    ),
    "by_day_of_week": ResultSpec(
        build_schema(city=TEXT, day_of_week=TEXT, trip_count=LONG),
        ("-city", "-trip_count", "day_of_week"),
    ),
}
RESULT_KEYS = build_schema(date=TEXT, hour=INT, city=TEXT, zone=TEXT, day_of_week=TEXT)


def with_zone(trips: DataFrame) -> DataFrame:
    """Add `zone`, the departure zone, which is used whenever a trip is attributed to a single zone."""
    return trips.withColumn("zone", col("zone_start"))


def count_trips(trips: DataFrame) -> DataFrame:
    """Return one row with the total trip count."""
    return trips.agg(trip_count())


def get_distinct_cities(trips: DataFrame) -> DataFrame:
    """Return the distinct city values, including null, without normalizing spelling."""
    return trips.select("city").distinct()


def daily_counts(trips: DataFrame, city: str | None = None) -> DataFrame:
    """Count trips by the stored `date` column, optionally filtered to one city."""
    return count_by(filter_trips(trips, city), "date")


def count_trips_by_hour(trips: DataFrame, city: str | None = None) -> DataFrame:
    """Count trips by the stored `hour` column across all dates, optionally filtered to one city."""
    return count_by(filter_trips(trips, city), "hour")


def count_trips_by_zone(trips: DataFrame) -> DataFrame:
    """Count departures per zone. Zones with the same name in different cities are grouped together."""
    return count_by(with_zone(trips), "zone")


def weekday_counts(trips: DataFrame) -> DataFrame:
    """Count trips by city and the stored `day_of_week` column."""
    return count_by(trips, "city", "day_of_week")


def compute_city_stats(trips: DataFrame, half_even: bool = False) -> DataFrame:
    """Compute each city's trip count and exact mean of finite distances, rounded to two decimal places."""
    totals = compute_trip_totals(trips, {"cities": ["city"]})
    return totals.select(
        "city", exact_mean(half_even=half_even).alias("avg_distance"), "trip_count"
    )


def rank_cities(stats: DataFrame, by: str = "trip_count") -> DataFrame:
    """Add each city's 1-based `position`, in descending order of the column `by`."""
    return with_position(stats, [desc(by), "city"])


def top_zones(counts: DataFrame, limit: int = DEFAULT_TOP_ZONES) -> DataFrame:
    """Return the top `limit` zones from `count_trips_by_zone` with their `position`. Ties do not extend the limit."""
    if limit < 0:
        raise ValueError(f"the number of zones must not be negative, not {limit}")
    return top(counts, RESULT_SPECS["top_zones"].sort_columns(), limit)


def compute_live_result(trips: DataFrame, name: str) -> DataFrame:
    """Compute the named standard result directly from trips. The output is unsorted."""
    return (
        compute_city_stats(trips)
        if name == "avg_distance"
        else count_by(with_zone(trips), *RESULT_SPECS[name].keys)
    )


def result_totals(
    trips: DataFrame, names: Collection[str] = tuple(RESULT_SPECS)
) -> DataFrame:
    """Compute additive totals for the named results in a single scan, always including `avg_distance`."""
    groupings = {
        name: RESULT_SPECS[name].keys
        for name in RESULT_SPECS
        if name in (*names, "avg_distance")
    }
    return compute_trip_totals(with_zone(trips), groupings)


def compute_result_from_totals(totals: DataFrame, name: str) -> DataFrame:
    """Compute the named standard result from `result_totals`. The output is unsorted."""
    result = select_grouping(totals, name)
    if name == "avg_distance":
        result = result.withColumn("avg_distance", exact_mean())
    return result.select(RESULT_SPECS[name].schema.names)
