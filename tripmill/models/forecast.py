"""Forecast hourly demand per city as a recent level multiplied by a weekly seasonal profile.

Both the level and the profile are shrunk towards global estimates across all cities. This stabilizes small
cities, whose counts are mostly noise, and has little effect on large ones.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    date_from_unix_date,
    exp,
    explode,
    least,
    lit,
    log,
    sequence,
    sqrt,
    try_divide,
    weekday,
    when,
)

from tripmill.functions import wallclock
from tripmill.functions.picks import total
from tripmill.operators.demand import ANOMALY_SCORE_THRESHOLD, SURGE_RATIO
from tripmill.operators.grouping import count_by, sum_by
from tripmill.operators.trips import filter_not_null
from tripmill.workspace import pin

HORIZON_DAYS = 28
BASELINE_DAYS = 28
LEVEL_HALF_LIFE_DAYS = 14
SHAPE_HALF_LIFE_DAYS = 365
# Prior strength: the number of trips a city needs before its own data outweighs the global prior.
LEVEL_PRIOR_TRIPS = 200
SHAPE_PRIOR_TRIPS = 5000

_HOUR_OF_WEEK_KEYS = ["weekday", "hour"]


def forecast_demand(
    trips: DataFrame, cities: DataFrame, start: str, days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast hourly trips for each `city` in `cities`, over `days` days from the date `start`.

    `predicted_trips` uses only trips before `start`. The result also includes `actual_trips`, where
    available, and `baseline_trips`, the city's mean hourly count over the preceding four weeks.
    """
    first_day = (date.fromisoformat(start) - date(1970, 1, 1)).days
    day = wallclock.day_number().alias("day")
    hour = F.hour("timestamp").alias("hour")
    hourly = pin(
        count_by(filter_not_null(trips, "city", "timestamp"), "city", day, hour)
    )
    history = hourly.withColumn("age", first_day - col("day")).filter("age > 0")
    actuals = hourly.filter(col("day") >= first_day)

    weighted_counts = pin(_compute_weighted_counts(history))
    city_totals = sum_by(
        weighted_counts.drop(*_HOUR_OF_WEEK_KEYS), ["city"]
    ).withColumnRenamed("usual", "city_usual")
    features = (
        _build_hourly_grid(cities, first_day, days)
        .join(actuals, ["city", "day", "hour"], "left")
        .join(
            weighted_counts.select("city", *_HOUR_OF_WEEK_KEYS, "usual"),
            ["city", *_HOUR_OF_WEEK_KEYS],
            "left",
        )
        .join(city_totals, "city", "left")
        .join(
            broadcast(_compute_global_profile(weighted_counts)),
            _HOUR_OF_WEEK_KEYS,
            "left",
        )
        .fillna(0)
    )
    predicted = (
        _smoothed_weekly_level(days_known=history.agg(F.max("age")).scalar())
        * _smoothed_hourly_share()
    )
    return features.select(
        "city",
        wallclock.format_day_number("day").alias("date"),
        "hour",
        col("trip_count").alias("actual_trips"),
        coalesce(predicted, lit(0.0)).alias("predicted_trips"),
        (col("last_weeks") / (BASELINE_DAYS * 24)).alias("baseline_trips"),
    )


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Return one row with the total actual trips and the sum of squared errors of the model and the baseline."""
    actual = col("actual_trips")
    return forecast.agg(
        total(actual).alias("actual_trips"),
        total((col("predicted_trips") - actual) ** 2).alias("model_error"),
        total((col("baseline_trips") - actual) ** 2).alias("baseline_error"),
    )


def _compute_weighted_counts(history: DataFrame) -> DataFrame:
    """Compute exponentially weighted counts per city and hour of week: `usual` decays slowly, `recent` quickly.

    Outlier days, such as festivals, are capped at a threshold derived from the surrounding days.
    """
    rolling_window = (
        Window.partitionBy("city")
        .orderBy("day")
        .rangeBetween(-BASELINE_DAYS, BASELINE_DAYS)
    )
    geometric_mean = exp(avg(log("trip_count")).over(rolling_window))
    daily_cap = SURGE_RATIO * geometric_mean + ANOMALY_SCORE_THRESHOLD * sqrt(
        geometric_mean
    )
    day_weight = least(lit(1.0), daily_cap / col("trip_count"))
    daily = sum_by(history.select("city", "day", "trip_count"), ["city", "day"])
    weighted_history = history.join(
        daily.select("city", "day", day_weight.alias("trust")), ["city", "day"]
    )

    def decayed_sum(half_life: int) -> Column:
        return F.sum(
            col("trip_count") * col("trust") * F.pow(0.5, col("age") / half_life)
        )

    return weighted_history.groupBy("city", _weekday().alias("weekday"), "hour").agg(
        decayed_sum(SHAPE_HALF_LIFE_DAYS).alias("usual"),
        decayed_sum(LEVEL_HALF_LIFE_DAYS).alias("recent"),
        total(when(col("age") <= BASELINE_DAYS, col("trip_count"))).alias("last_weeks"),
    )


def _compute_global_profile(weighted_counts: DataFrame) -> DataFrame:
    """Compute the seasonal profile across all cities, with one row per hour of week (at most 168)."""
    return sum_by(weighted_counts.drop("city"), _HOUR_OF_WEEK_KEYS).select(
        *_HOUR_OF_WEEK_KEYS,
        try_divide("usual", _global_sum("usual")).alias("common_share"),
        try_divide(_global_sum("recent"), _global_sum("usual")).alias(
            "recent_per_usual"
        ),
    )


def _build_hourly_grid(cities: DataFrame, first_day: int, days: int) -> DataFrame:
    return (
        cities.select("city")
        .distinct()
        .withColumn("day", explode(sequence(lit(first_day), lit(first_day + days - 1))))
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .withColumn("weekday", _weekday())
    )


def _smoothed_weekly_level(days_known: Column) -> Column:
    """Return a city's recent trips per week, shrunk towards the level implied by its size and the global trend."""
    expected = col("city_usual") * col("recent_per_usual")
    smoothed_count = (
        expected * (col("recent") + LEVEL_PRIOR_TRIPS) / (expected + LEVEL_PRIOR_TRIPS)
    )
    decay = 0.5 ** (1 / LEVEL_HALF_LIFE_DAYS)
    effective_days = decay * (1 - F.pow(decay, days_known)) / (1 - decay)
    return smoothed_count / effective_days * 7


def _smoothed_hourly_share() -> Column:
    """Return an hour's share of the city's weekly trips, shrunk towards its global share."""
    return (col("usual") + SHAPE_PRIOR_TRIPS * col("common_share")) / (
        col("city_usual") + SHAPE_PRIOR_TRIPS
    )


def _weekday() -> Column:
    return weekday(date_from_unix_date("day"))


def _global_sum(column: str) -> Column:
    return F.sum(column).over(Window.partitionBy())
