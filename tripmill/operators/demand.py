"""Time-series analysis of trip demand.

Trips are pre-aggregated by city and time bucket before window functions are applied. The size of a city's
window partition is therefore bounded by the number of buckets, regardless of its trip volume.
"""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    hour,
    lag,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    window,
)

from tripmill.functions import wallclock
from tripmill.functions.amounts import finite_or_null
from tripmill.functions.picks import peak_hour, total
from tripmill.operators.grouping import aggregate_grouping_sets, count_by, trip_count
from tripmill.operators.joins import Lookup
from tripmill.operators.trips import filter_not_null
from tripmill.workspace import pin

CUBE_DIMENSIONS = ("city", "day_of_week", "hour")
MINUTES_PER_DAY = 1440

# An anomaly must be both statistically significant (Poisson z-score) and large relative to the baseline.
ANOMALY_SCORE_THRESHOLD = 3.0
SURGE_RATIO = 1.5
DROP_RATIO = 0.5


def demand_cube(trips: DataFrame) -> DataFrame:
    """Cube trip count and mean finite distance by city, weekday and hour. `grouped_by` names the grouping set."""
    distance = finite_or_null("distance_km")
    cells = trips.groupBy(*CUBE_DIMENSIONS).agg(
        trip_count(),
        F.sum(distance).alias("total_km"),
        F.count(distance).alias("measured"),
    )
    sizes = range(len(CUBE_DIMENSIONS) + 1)
    subsets = {
        ",".join(keys): keys
        for size in sizes
        for keys in combinations(CUBE_DIMENSIONS, size)
    }
    mean = try_divide(F.sum("total_km"), F.sum("measured"))
    cube = aggregate_grouping_sets(
        cells,
        subsets,
        F.sum("trip_count").alias("trip_count"),
        mean.alias("avg_distance"),
    )
    return cube.select(
        col("grouping").alias("grouped_by"),
        *CUBE_DIMENSIONS,
        "trip_count",
        "avg_distance",
    )


def count_trips_by_city_day(trips: DataFrame) -> DataFrame:
    """Count trips per city and departure `day`, expressed as a `day_number`."""
    return count_by(
        filter_not_null(trips, "timestamp"), "city", wallclock.day_number().alias("day")
    )


def compute_daily_trend(trips: DataFrame) -> DataFrame:
    """Compute daily trips per city, with a 7-day moving average, week-over-week change and running total.

    The window frames span calendar days rather than rows, so a day without trips counts as zero.
    """
    city_window = Window.partitionBy("city").orderBy("day")
    sum_trips_over = F.sum("trip_count").over
    prev_week_count = coalesce(sum_trips_over(city_window.rangeBetween(-7, -7)), lit(0))
    return count_trips_by_city_day(trips).select(
        "city",
        wallclock.format_day_number("day").alias("date"),
        "trip_count",
        (sum_trips_over(city_window.rangeBetween(-6, 0)) / 7).alias("mean_7d"),
        prev_week_count.alias("week_before"),
        try_divide(col("trip_count") - prev_week_count, prev_week_count).alias(
            "weekly_change"
        ),
        sum_trips_over(city_window).alias("running_total"),
    )


def rank_cities_by_month(trips: DataFrame) -> DataFrame:
    """Compute each city's monthly trip count, share and rank, plus its rank in the previous calendar month.

    Tied cities share a rank, so ranking runs over distinct counts. A month with n trips has at most sqrt(2n).
    """
    counts = pin(
        count_by(
            filter_not_null(trips, "city", "timestamp"),
            wallclock.month_number().alias("number"),
            "city",
        )
    )
    by_month = Window.partitionBy("number")
    count = col("trip_count")
    cities = col("cities")
    offset = F.sum(cities).over(by_month.orderBy(count.desc())) - cities
    count_ranks = (
        counts.groupBy("number", "trip_count")
        .agg(F.count("*").alias("cities"))
        .withColumns(
            {
                "share": count / F.sum(count * cities).over(by_month),
                "city_rank": (offset + 1).cast("int"),
            }
        )
    )
    ranked = counts.join(count_ranks, ["number", "trip_count"])
    prev_month_window = (
        Window.partitionBy("city").orderBy("number").rangeBetween(-1, -1)
    )
    return ranked.select(
        wallclock.format_month_number("number").alias("month"),
        "city",
        "trip_count",
        "share",
        "city_rank",
        F.max("city_rank").over(prev_month_window).alias("previous_rank"),
    )


def find_zone_peak_hours(trips: DataFrame) -> DataFrame:
    """Find the peak hour of each departure zone, separately for weekdays and weekends."""
    hourly = count_by(
        filter_not_null(trips, "city", "zone_start", "timestamp"),
        "city",
        col("zone_start").alias("zone"),
        when(wallclock.is_weekend(), "weekend").otherwise("weekday").alias("day_type"),
        hour("timestamp").alias("hour"),
    )
    peaks = hourly.groupBy("city", "zone", "day_type").agg(
        F.sum("trip_count").alias("trip_count"),
        peak_hour().alias("peak_hour"),
        F.max("trip_count").alias("peak_trips"),
    )
    return peaks.withColumn("peak_share", col("peak_trips") / col("trip_count"))


def find_busiest_windows(trips: DataFrame, length_minutes: int = 60) -> DataFrame:
    """Find the time window with the most trips per city and date, among windows that start at a departure.

    Windows are half-open, [start, end), and may cross midnight. Ties resolve to the latest window. Per-minute
    counts prune the search to a few candidate start minutes. Only trips in those minutes and in the
    corresponding end minutes are then shuffled to find the exact start timestamp.
    """
    if not 1 <= length_minutes <= MINUTES_PER_DAY:
        raise ValueError(
            f"a window must last from a minute to a day, not {length_minutes} minutes"
        )
    departures = filter_not_null(trips, "city", "timestamp").select(
        "city", "timestamp", wallclock.epoch_minute().alias("minute")
    )
    candidates = pin(
        _find_candidate_minutes(count_by(departures, "city", "minute"), length_minutes)
    )

    # As the window slides through a minute, trips in the start minute leave it and trips in the end minute enter.
    is_start = col("change") < 0
    boundaries = candidates.withColumn("change", explode(lit([-1, 1]))).withColumn(
        "minute", col("opening") + when(is_start, 0).otherwise(length_minutes)
    )
    shifted_timestamp = col("timestamp") - wallclock.minutes(length_minutes)
    deltas = (
        Lookup(boundaries)
        .join(departures, ["city", "minute"], "inner")
        .groupBy(
            *candidates.columns,
            when(is_start, col("timestamp"))
            .otherwise(shifted_timestamp)
            .alias("start"),
        )
        .agg(
            F.sum("change").alias("net_change"), bool_or(is_start).alias("is_departure")
        )
    )
    cumulative_window = Window.partitionBy("city", "opening").orderBy("start")
    trips_in_window = (
        col("at_least")
        + F.sum("net_change").over(cumulative_window)
        - col("net_change")
    )
    windows = deltas.withColumn("inside", trips_in_window).filter("is_departure")
    busiest = windows.groupBy("city", "day", "day_trips").agg(
        F.max(struct("inside", "start")).alias("best")
    )
    return busiest.select(
        "city",
        wallclock.format_day_number("day").alias("date"),
        col("best.start").alias("window_start"),
        col("best.inside").alias("peak_trips"),
        "day_trips",
    )


def _find_candidate_minutes(minute_counts: DataFrame, length: int) -> DataFrame:
    """Find the minutes in which each day's busiest window could start.

    `at_least`, the count over `length` whole minutes, is a lower bound for the window starting at a minute's
    first departure. `at_most` adds one more minute and is an upper bound for any window starting in that minute.
    """
    departure_day = floor(col("minute") / MINUTES_PER_DAY)
    earliest_start_day = floor((col("minute") - length) / MINUTES_PER_DAY)
    by_day = Window.partitionBy("city", "day")
    minute_window = by_day.orderBy("minute")
    return (
        minute_counts.withColumn(
            "day", explode(sequence(earliest_start_day, departure_day))
        )
        .withColumn(
            "at_least",
            F.sum("trip_count").over(minute_window.rangeBetween(0, length - 1)),
        )
        .withColumn(
            "at_most", F.sum("trip_count").over(minute_window.rangeBetween(0, length))
        )
        .filter(col("day") == departure_day)
        .withColumns(
            {
                "day_trips": F.sum("trip_count").over(by_day),
                "to_beat": F.max("at_least").over(by_day),
            }
        )
        .filter(col("at_most") >= col("to_beat"))
        .select("city", "day", col("minute").alias("opening"), "at_least", "day_trips")
    )


def detect_demand_anomalies(
    trips: DataFrame, weeks: int = 4, min_weeks: int = 2
) -> DataFrame:
    """Score each city's daily count against the mean non-zero count for that weekday in the previous `weeks` weeks.

    Days without trips are also scored, up to the latest day in any city, because a total outage produces no rows.
    """
    daily = pin(count_trips_by_city_day(filter_not_null(trips, "city")))
    week_offset = col("weeks_later")
    count = col("trip_count")
    with_baseline = (
        daily.withColumn("weeks_later", explode(sequence(lit(0), lit(weeks))))
        .withColumn("day", col("day") + 7 * week_offset)
        .filter(col("day") <= daily.agg(F.max("day")).scalar())
        .groupBy("city", "day")
        .agg(
            total(when(week_offset == 0, count)).alias("trip_count"),
            avg(when(week_offset > 0, count)).alias("baseline"),
            count_if(week_offset > 0).alias("weeks_known"),
        )
        .filter(col("weeks_known") >= min_weeks)
    )
    baseline = col("baseline")
    z_score = (count - baseline) / sqrt(baseline)
    label = (
        when(
            (z_score > ANOMALY_SCORE_THRESHOLD) & (count > SURGE_RATIO * baseline),
            "surge",
        )
        .when(
            (z_score < -ANOMALY_SCORE_THRESHOLD) & (count < DROP_RATIO * baseline),
            "drop",
        )
        .otherwise("normal")
    )
    date = wallclock.format_day_number("day").alias("date")
    return with_baseline.select(
        "city", date, count, baseline, z_score.alias("score"), label.alias("verdict")
    )


def service_gaps(trips: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find gaps longer than `min_hours` between consecutive departures in each city.

    Such a gap cannot fit inside a `min_hours` bucket, so only each bucket's first and last departures are needed.
    """
    buckets = (
        filter_not_null(trips, "city", "timestamp")
        .groupBy("city", floor(wallclock.epoch_hour() / min_hours).alias("slot"))
        .agg(F.min("timestamp").alias("gap_end"), F.max("timestamp").alias("last"))
    )
    gaps = buckets.withColumn(
        "gap_start", lag("last").over(Window.partitionBy("city").orderBy("slot"))
    )
    gap_seconds = wallclock.seconds_between(col("gap_start"), col("gap_end"))
    return gaps.filter(gap_seconds > min_hours * 3600).select(
        "city",
        "gap_start",
        "gap_end",
        (gap_seconds.cast("double") / 3600).alias("gap_hours"),
    )


def sliding_demand(
    trips: DataFrame, length: str = "60 minutes", slide: str = "15 minutes"
) -> DataFrame:
    """Count trips per city in sliding windows of departure time. Supports batch and streaming DataFrames."""
    counts = count_by(
        filter_not_null(trips, "timestamp"), "city", window("timestamp", length, slide)
    )
    return counts.selectExpr(
        "city", "window.start AS window_start", "window.end AS window_end", "trip_count"
    )
