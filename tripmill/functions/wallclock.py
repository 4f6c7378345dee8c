"""Calendar arithmetic on wall-clock timestamps (`timestamp_ntz`).

Spark's `date_format`, `date_trunc` and `timestampdiff` convert these values through the session time zone,
which shifts any that fall in a daylight-saving gap. The expressions here avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    get,
    hour,
    lit,
    minute,
    pmod,
    unix_date,
    unix_micros,
    weekday,
    when,
    year,
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
RUSH_HOURS = (7, 8, 9, 16, 17, 18)
NIGHT_HOURS = (21, 22, 23, 0, 1, 2, 3, 4)


def timestamp_ntz_literal(text: str) -> Column:
    """Create a `timestamp_ntz` literal from an ISO date or datetime string."""
    return lit(text).cast("timestamp_ntz")


def to_utc_ntz(column: str) -> Column:
    """Convert a `timestamp` column to `timestamp_ntz` in UTC."""
    return timestamp_ntz_literal("1970-01-01") + unix_micros(column) * expr(
        "INTERVAL '0.000001' SECOND"
    )


def minutes(count: int) -> Column:
    """Return an interval of `count` minutes for timestamp arithmetic."""
    return expr(f"INTERVAL {count:d} MINUTES")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed number of seconds from `start` to `end` as an exact decimal."""
    return (end - start).cast("decimal(20,6)")


def format_date(column: str = "timestamp") -> Column:
    """Format the date as YYYY-MM-DD."""
    return col(column).cast("date").cast("string")


def weekday_index(column: str = "timestamp") -> Column:
    """Return the weekday index, from 0 (Monday) to 6 (Sunday)."""
    return weekday(col(column).cast("date"))


def weekday_name(column: str = "timestamp") -> Column:
    """Return the full English name of the weekday."""
    return get(lit(list(WEEKDAYS)), weekday_index(column))


def is_weekend(column: str = "timestamp") -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return weekday_index(column) >= WEEKDAYS.index("Saturday")


def day_number(column: str = "timestamp") -> Column:
    """Return the number of days since 1970-01-01."""
    return unix_date(col(column).cast("date"))


def epoch_hour(column: str = "timestamp") -> Column:
    """Whole hours since 1970-01-01 00:00."""
    return day_number(column).cast("long") * 24 + hour(column)


def epoch_minute(column: str = "timestamp") -> Column:
    """Whole minutes since 1970-01-01 00:00."""
    return epoch_hour(column) * 60 + minute(column)


def month_number(column: str = "timestamp") -> Column:
    """Return the number of calendar months since January of year 0, so consecutive months differ by one."""
    date = col(column).cast("date")
    return year(date) * 12 + F.month(date) - 1


def format_day_number(column: str) -> Column:
    """Format a column of `day_number` values as YYYY-MM-DD."""
    return date_from_unix_date(col(column).cast("int")).cast("string")


def format_month_number(column: str) -> Column:
    """Format a column of `month_number` values as YYYY-MM."""
    month = col(column)
    formatted = format_string("%04d-%02d", floor(month / 12), pmod(month, lit(12)) + 1)
    return when(month.isNotNull(), formatted)


def calendar_columns(column: str = "timestamp") -> dict[str, Column]:
    """Derive a trip's `hour`, `day_of_week` and `date` columns. All are null if the timestamp is null."""
    return {
        "hour": hour(column),
        "day_of_week": weekday_name(column),
        "date": format_date(column),
    }
