"""Rider activity analytics. A shared account can cause heavy skew, so none of these sorts trips by rider alone."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    last,
    lead,
    lit,
    struct,
    when,
)

from tripmill.functions import wallclock
from tripmill.functions.amounts import valid_distance
from tripmill.functions.picks import total
from tripmill.operators.grouping import aggregate_grouping_sets, trip_count
from tripmill.operators.ordering import assign_range_slices, repartition_by_slice
from tripmill.operators.trips import filter_not_null
from tripmill.operators.versions import latest_copies
from tripmill.workspace import pin

CONNECTION_MINUTES = 60
SESSION_GAP_MINUTES = 60

_JOURNEY_ORDER = ("user_id", "first_departure", "journey_id")
_JOURNEY_START_COLUMNS = ("journey_id", "user_id", "city", "origin", "first_departure")
_JOURNEY_COLUMNS = (
    *_JOURNEY_START_COLUMNS[:4],
    "destination",
    "first_departure",
    "last_departure",
    "legs",
)


def rider_profiles(trips: DataFrame) -> DataFrame:
    """Compute each rider's trip count, active days, first and last departure, valid distance and top origin."""
    aggregates = aggregate_grouping_sets(
        filter_not_null(trips, "user_id").withColumn("day", wallclock.day_number()),
        {"days": ["user_id", "day"], "places": ["user_id", "city", "zone_start"]},
        trip_count(),
        F.min("timestamp").alias("first_trip"),
        F.max("timestamp").alias("last_trip"),
        F.sum(valid_distance()).alias("total_km"),
    )
    is_daily = col("grouping") == "days"
    has_origin = col("city").isNotNull() & col("zone_start").isNotNull()
    top_origin = F.min(
        when(has_origin, struct(-col("trip_count"), "city", "zone_start"))
    )
    return aggregates.groupBy("user_id").agg(
        total(when(is_daily, col("trip_count"))).alias("trip_count"),
        count("day").alias("active_days"),
        F.min("first_trip").alias("first_trip"),
        F.max("last_trip").alias("last_trip"),
        total(when(is_daily, col("total_km"))).alias("total_km"),
        top_origin["city"].alias("usual_city"),
        top_origin["zone_start"].alias("usual_zone"),
    )


def compute_rider_retention(trips: DataFrame) -> DataFrame:
    """Compute monthly cohort retention, where a rider's cohort is the month of their first trip."""
    activity = filter_not_null(trips, "user_id", "timestamp").select(
        "user_id", wallclock.month_number().alias("month")
    )
    cohort_activity = activity.distinct().withColumn(
        "cohort", F.min("month").over(Window.partitionBy("user_id"))
    )
    counts = cohort_activity.groupBy("cohort", "month").agg(
        count("*").alias("active_riders")
    )
    # All riders of a cohort are active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_riders").over(Window.partitionBy("cohort"))
    return counts.select(
        wallclock.format_month_number("cohort").alias("cohort_month"),
        (col("month") - col("cohort")).alias("months_since"),
        "active_riders",
        cohort_size.alias("cohort_size"),
        (col("active_riders") / cohort_size).alias("retention"),
    )


def build_rider_journeys(
    trips: DataFrame, connection_minutes: int = CONNECTION_MINUTES
) -> DataFrame:
    """Chain each rider's trips into journeys, using the last inserted version of each trip.

    A trip continues the previous one if it departs within `connection_minutes` of it, in the same city,
    from the zone where that trip ended. Trips are range-partitioned into even slices, which may split a
    rider's trips. Each slice is chained independently, and only its first and last segments are then merged
    with those of adjacent slices.
    """
    latest_trips = latest_copies(
        trips.select(
            "_id", "trip_id", "user_id", "city", "zone_start", "zone_end", "timestamp"
        )
    )
    legs = filter_not_null(latest_trips, "user_id", "timestamp").selectExpr(
        "_id AS journey_id",
        "user_id",
        "city",
        "zone_start AS origin",
        "zone_end AS destination",
        "timestamp AS first_departure",
    )
    sliced_legs = assign_range_slices(legs, _JOURNEY_ORDER).selectExpr(
        "*", "first_departure AS last_departure", "1L AS legs"
    )
    segments = pin(
        _merge_journey_segments(
            repartition_by_slice(sliced_legs), "slice", lit(True), connection_minutes
        )
    )

    is_boundary = col("is_first") | col("is_last")
    boundary_journeys = _merge_journey_segments(
        segments.filter(is_boundary), "user_id", col("is_first"), connection_minutes
    )
    return (
        segments.filter(~is_boundary)
        .unionByName(boundary_journeys)
        .select(*_JOURNEY_COLUMNS)
    )


def _merge_journey_segments(
    segments: DataFrame,
    partition_column: str,
    may_continue: Column,
    connection_minutes: int,
) -> DataFrame:
    """Merge consecutive connecting segments, flagging the first and last result in each window partition."""
    window = Window.partitionBy(partition_column).orderBy(*_JOURNEY_ORDER)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def lag(column: str) -> Column:
        return F.lag(column).over(window)

    is_continuation = (
        may_continue
        & (col("user_id") == lag("user_id"))
        & (col("city") == lag("city"))
        & (col("origin") == lag("destination"))
        & (
            col("first_departure")
            <= lag("last_departure") + wallclock.minutes(connection_minutes)
        )
    )
    flagged_segments = segments.withColumns(
        {
            "starts": ~coalesce(is_continuation, lit(False)),
            "legs_before": F.sum("legs").over(cumulative_window) - col("legs"),
        }
    )
    journey_start = when(col("starts"), struct(*_JOURNEY_START_COLUMNS, "legs_before"))
    journey_ends = flagged_segments.withColumns(
        {
            "head": last(journey_start, ignorenulls=True).over(cumulative_window),
            "next_starts": lead("starts").over(window),
        }
    ).filter(coalesce("next_starts", lit(True)))
    return journey_ends.selectExpr(
        *(f"head.{name}" for name in _JOURNEY_START_COLUMNS),
        "destination",
        "last_departure",
        "legs_before + legs - head.legs_before AS legs",
        "head.legs_before = 0 AS is_first",
        "next_starts IS NULL AS is_last",
    )


def to_single_trip_sessions(trips: DataFrame) -> DataFrame:
    """Convert each trip with a rider and timestamp into a single-trip session for `merge_sessions`."""
    return filter_not_null(trips, "user_id", "timestamp").selectExpr(
        "user_id",
        "timestamp AS first_departure",
        "timestamp AS last_departure",
        "1L AS trip_count",
    )


def merge_sessions(
    sessions: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge a rider's sessions that overlap or are less than `gap_minutes` apart.

    Sessions that start in the same `gap_minutes` time bucket always merge, so they are pre-aggregated before
    the shuffle. This leaves at most one row per rider and bucket to sort.
    """
    session_aggs = (
        F.min("first_departure").alias("first_departure"),
        F.max("last_departure").alias("last_departure"),
        F.sum("trip_count").alias("trip_count"),
    )
    time_bucket = floor(wallclock.epoch_minute("first_departure") / gap_minutes).alias(
        "slot"
    )
    window = Window.partitionBy("user_id").orderBy("slot")
    previous_departure = F.max("last_departure").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = col("first_departure") < previous_departure + wallclock.minutes(
        gap_minutes
    )
    return (
        sessions.groupBy("user_id", time_bucket)
        .agg(*session_aggs)
        .withColumn("starts", when(is_continuation, 0).otherwise(1))
        .withColumn("session", F.sum("starts").over(window))
        .groupBy("user_id", "session")
        .agg(*session_aggs)
        .drop("session")
    )
