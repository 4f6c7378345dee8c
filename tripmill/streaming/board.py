"""The city leaderboard: summary metrics for each city, updated as trips arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tripmill.functions.amounts import EXACT_SUM_SCHEMA, exact_mean
from tripmill.functions.picks import argmax_non_null, peak_hour
from tripmill.operators.aggregates import rank_cities, with_zone
from tripmill.operators.grouping import merge_counts, compute_trip_totals
from tripmill.operators.trips import with_calendar
from tripmill.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from tripmill.sources.tableset import Table, TableSet
from tripmill.streaming.runner import start_table_sink

_GROUPINGS = {"city": ["city"], "hours": ["city", "hour"], "zones": ["city", "zone"]}

LEADERBOARD = Table(
    "city_board",
    build_schema(
        city=TEXT,
        trip_count=LONG,
        avg_distance=DOUBLE,
        peak_hour=INT,
        top_zone=TEXT,
        position=INT,
    ),
)
LEADERBOARD_TOTALS = Table(
    "city_board_totals",
    build_schema(
        EXACT_SUM_SCHEMA, grouping=TEXT, city=TEXT, hour=INT, zone=TEXT, trip_count=LONG
    ),
    keys=("grouping", "city", "hour", "zone"),
)


def keep_city_board(
    feed: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains `city_board`: trip count, mean distance, peak hour, top zone and rank per city.

    These metrics are not all additive, so each micro-batch recomputes the leaderboard from running totals.
    """
    trips = with_zone(with_calendar(feed)).select("city", "hour", "zone", "distance_km")
    return start_table_sink(trips, target, LEADERBOARD.name, _update_leaderboard, every)


def _update_leaderboard(tables: TableSet, trips: DataFrame) -> None:
    tables.merge(
        LEADERBOARD_TOTALS, compute_trip_totals(trips, _GROUPINGS), merge_counts
    )
    is_city_total = col("grouping") == "city"
    by_city = tables.read(LEADERBOARD_TOTALS).groupBy("city")
    city_metrics = by_city.agg(
        F.max(when(is_city_total, col("trip_count"))).alias("trip_count"),
        F.max(when(is_city_total, exact_mean())).alias("avg_distance"),
        peak_hour().alias("peak_hour"),
        argmax_non_null("zone").alias("top_zone"),
    )
    tables.replace(LEADERBOARD, rank_cities(city_metrics))
