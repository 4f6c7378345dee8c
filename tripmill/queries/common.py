"""Parameters and SQL fragments shared by several queries."""

from tripmill.schemas import TRIP, TRIP_FIELDS

FEATURED_CITY = "Orvelune"
FEATURED_DATE = "2024-05-18"

TRIP_FIELD_LIST = ", ".join(f'"{name}"' for name in TRIP_FIELDS.names)
TRIP_COLUMN_LIST = ", ".join(f'"{name}"' for name in TRIP.names)
CALENDAR_EXPRS = """hour("timestamp")::INT AS hour, dayname("timestamp") AS day_of_week,
    strftime("timestamp", '%Y-%m-%d') AS date"""
FEED_TRIPS = f"(SELECT *, {CALENDAR_EXPRS} FROM trip_feed)"
DEDUPLICATED_TRIPS = "(SELECT * FROM trips QUALIFY trip_id IS NULL OR _id = max(_id) OVER (PARTITION BY trip_id))"
LATEST_MESSAGES = f"""(
    SELECT * FROM {FEED_TRIPS} WHERE trip_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC, message_id DESC) = 1)"""
STORE_AND_FEED = f"(SELECT {TRIP_COLUMN_LIST} FROM trips UNION ALL SELECT {TRIP_COLUMN_LIST} FROM {FEED_TRIPS})"
LISTING_ORDER = '"timestamp" NULLS LAST, trip_id NULLS LAST, _id'


def decimal_mean_sql(
    column: str = "distance_km", places: int = 2, half_even: bool = False
) -> str:
    """Build an aggregate for the exact mean of finite values with up to nine decimals, using integer arithmetic."""
    finite_value = f"CASE WHEN isfinite({column}) THEN {column} END"
    scaled_sum = f"sum((({finite_value})::DECIMAL(27, 9) * 1000000000)::HUGEINT)"
    divisor = f"(count({finite_value})::HUGEINT * {10 ** (9 - places)})"
    scaled_abs_mean = f"((2 * abs({scaled_sum}) + {divisor}) // (2 * {divisor}))"
    if half_even:
        scaled_abs_mean = f"({scaled_abs_mean} - ((2 * abs({scaled_sum})) % (4 * {divisor}) = {divisor})::INT)"
    return f"((sign({scaled_sum}) * {scaled_abs_mean})::DOUBLE / {10**places})"


def city_stats_sql(source: str = "trips", half_even: bool = False) -> str:
    """Build a subquery for the trip count and mean distance per city."""
    mean_expr = decimal_mean_sql(half_even=half_even)
    return f"(SELECT city, {mean_expr} AS avg_distance, count(*) AS trip_count FROM {source} GROUP BY city)"


def most_frequent_sql(column: str, source: str, ties: str = "ASC") -> str:
    """Build a scalar subquery for the most frequent non-null value of a column."""
    return f"""(SELECT {column} FROM {source} WHERE {column} IS NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC, {column} {ties} LIMIT 1)"""
