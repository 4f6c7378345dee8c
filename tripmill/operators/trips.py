"""Enrich, filter and list trip records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from tripmill.functions.wallclock import calendar_columns
from tripmill.operators.ordering import top
from tripmill.schemas import TRIP

DEFAULT_LISTING_LIMIT = 100
MAX_LISTING_LIMIT = 1000


def with_calendar(trips: DataFrame, column: str = "timestamp") -> DataFrame:
    """Add the departure `hour`, `day_of_week` and `date` columns to a batch or streaming DataFrame."""
    return trips.withColumns(calendar_columns(column))


def filter_trips(
    trips: DataFrame, city: str | None = None, date: str | None = None
) -> DataFrame:
    """Filter trips by exact match on city and stored date. Passing None or '' disables that filter."""
    for column, value in (("city", city), ("date", date)):
        if value:
            trips = trips.filter(col(column) == value)
    return trips


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this supports predicate pushdown."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def drop_store_id(trips: DataFrame) -> DataFrame:
    """Drop the store's internal `_id` column."""
    return trips.drop("_id")


def listing_order() -> list[Column]:
    """Return an ascending sort order on departure time, with both IDs as tiebreakers for deterministic results."""
    return [asc_nulls_last(column) for column in ("timestamp", "trip_id", "_id")]


def list_trips(
    trips: DataFrame,
    city: str | None = None,
    date: str | None = None,
    limit: int = DEFAULT_LISTING_LIMIT,
) -> DataFrame:
    """Return the first `limit` matching trips, with a `position` column and without the internal `_id`."""
    if not 1 <= limit <= MAX_LISTING_LIMIT:
        raise ValueError(f"limit must be from 1 to {MAX_LISTING_LIMIT}, not {limit}")
    return top(filter_trips(trips, city, date), listing_order(), limit).select(
        "position", *TRIP.names
    )
