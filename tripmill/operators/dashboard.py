"""Precompute the dashboard's summary metrics and chart series for every city filter option."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    struct,
    when,
)

from tripmill.functions.amounts import exact_mean, exact_sum, split_amount
from tripmill.functions.picks import argmax_non_null, peak_hour, total
from tripmill.operators.aggregates import (
    DEFAULT_TOP_ZONES,
    rank_cities,
    top_zones,
    with_zone,
)
from tripmill.operators.grouping import (
    select_grouping,
    union_all,
    sum_by,
    compute_trip_totals,
)
from tripmill.operators.ordering import top_n_per_group
from tripmill.operators.trips import filter_not_null
from tripmill.workspace import pin

# Sentinel for "no filter", used in both the city picker and requests.
NO_FILTER = ""
CHART_DAYS = 30


def explode_matching_filters(column: str) -> Column:
    """Explode a value into one row per matching filter: `NO_FILTER`, and the value itself unless null or empty."""
    value = col(column)
    no_filter = lit(NO_FILTER)
    return explode(
        when(value != NO_FILTER, array(no_filter, value)).otherwise(array(no_filter))
    )


def aggregate_by_selection(city_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum per-city counts by `selection` and `keys`, where a selection is one named city or all cities."""
    exploded = city_counts.select(
        explode_matching_filters("city").alias("selection"), *keys, "trip_count"
    )
    return sum_by(exploded, ["selection", *keys])


def headline_figures(stats: DataFrame) -> DataFrame:
    """Summarize `compute_city_stats` in one row: total_trips, city_count, avg_distance, top_city and longest_city.

    `avg_distance` is the unweighted mean of the per-city means, not the mean over trips. It is rounded
    to one decimal place, and is 0 if no city has a mean.
    """
    metrics = stats.withColumns(split_amount("avg_distance")).agg(
        total("trip_count").alias("total_trips"),
        count("*").alias("city_count"),
        argmax_non_null("city").alias("top_city"),
        argmax_non_null("city", "avg_distance").alias("longest_city"),
        *exact_sum(),
    )
    avg_distance = coalesce(exact_mean(places=1), lit(0.0)).alias("avg_distance")
    return metrics.select(
        "total_trips", "city_count", avg_distance, "top_city", "longest_city"
    )


def find_peak_hour(hourly: DataFrame) -> DataFrame:
    """Return one row with the `peak_hour` from `count_trips_by_hour`: the latest on ties, null without trips."""
    return hourly.agg(peak_hour().alias("peak_hour"))


def build_overview(
    daily: DataFrame, hourly: DataFrame, stats: DataFrame, zones: DataFrame
) -> DataFrame:
    """Summarize four standard results in one row, without reading trips."""
    return headline_figures(stats).select(
        "total_trips",
        "city_count",
        "avg_distance",
        find_peak_hour(hourly).scalar().alias("peak_hour"),
        "top_city",
        zones.agg(argmax_non_null("zone")).scalar().alias("top_zone"),
        "longest_city",
        daily.agg(F.max("date")).scalar().alias("latest_date"),
    )


def last_days(daily: DataFrame, limit: int = CHART_DAYS) -> DataFrame:
    """Return the latest `limit` dates with trips, oldest first. Days without trips do not count towards the limit."""
    return (
        filter_not_null(daily, "date")
        .orderBy(desc("date"))
        .limit(limit)
        .orderBy("date")
    )


def compute_zone_shares(counts: DataFrame, limit: int = DEFAULT_TOP_ZONES) -> DataFrame:
    """Return the top zones from `count_trips_by_zone`, each with its `share` of the trips in those top zones."""
    top_counts = top_zones(pin(counts), limit)
    return top_counts.withColumn(
        "share", col("trip_count") / top_counts.agg(F.sum("trip_count")).scalar()
    )


def build_dashboard_summary(trips: DataFrame) -> DataFrame:
    """Compute the five summary metrics per selection. Only the peak hour depends on the selection."""
    totals = pin(
        compute_trip_totals(trips, {"cities": ["city"], "hourly": ["city", "hour"]})
    )
    metrics = (
        headline_figures(_city_stats_from_totals(totals)).select(struct("*")).scalar()
    )
    # The "all cities" selection must exist even when there are no trips.
    default_selection = trips.sparkSession.range(1).select(
        lit(NO_FILTER).alias("selection")
    )
    hourly = union_all(
        aggregate_by_selection(select_grouping(totals, "hourly"), ["hour"]),
        default_selection,
    )
    peaks = hourly.groupBy("selection").agg(peak_hour().alias("peak_hour"))
    return peaks.withColumn("all", metrics).select(
        "selection",
        "all.total_trips",
        "all.city_count",
        "all.avg_distance",
        "peak_hour",
        "all.top_city",
    )


def build_dashboard_charts(
    trips: DataFrame, days: int = CHART_DAYS, zone_limit: int = DEFAULT_TOP_ZONES
) -> DataFrame:
    """Compute the data points for the four charts in a single scan.

    'daily' and 'hourly' are computed for every selection; 'cities' and 'zones' only for `NO_FILTER`.
    """
    groupings = {
        "daily": ["city", "date"],
        "hourly": ["city", "hour"],
        "cities": ["city"],
        "zones": ["zone"],
    }
    totals = pin(compute_trip_totals(with_zone(trips), groupings))

    def build_series(chart: str, key: str) -> DataFrame:
        return aggregate_by_selection(
            filter_not_null(select_grouping(totals, chart), key), [key]
        )

    def add_position(points: DataFrame, key: str) -> DataFrame:
        return points.withColumn(
            "position", row_number().over(Window.partitionBy("selection").orderBy(key))
        )

    latest_days = top_n_per_group(
        build_series("daily", "date"), ["selection"], [desc("date")], days
    )
    return union_all(
        _to_chart_points(add_position(latest_days, "date"), "daily", "date"),
        _to_chart_points(
            add_position(build_series("hourly", "hour"), "hour"), "hourly", "hour"
        ),
        _to_chart_points(
            rank_cities(_city_stats_from_totals(totals), by="avg_distance"),
            "cities",
            "city",
            "avg_distance",
        ),
        _to_chart_points(
            compute_zone_shares(select_grouping(totals, "zones"), zone_limit),
            "zones",
            "zone",
            "share",
        ),
    )


def _city_stats_from_totals(totals: DataFrame) -> DataFrame:
    return select_grouping(totals, "cities").select(
        "city", exact_mean().alias("avg_distance"), "trip_count"
    )


def _to_chart_points(
    df: DataFrame, chart: str, label_col: str, measure_col: str | None = None
) -> DataFrame:
    return df.select(
        "selection" if "selection" in df.columns else lit(NO_FILTER).alias("selection"),
        lit(chart).alias("chart"),
        "position",
        col(label_col).cast("string").alias("label"),
        "trip_count",
        (col(measure_col) if measure_col else lit(None))
        .cast("double")
        .alias("measure"),
    )
