"""Exact statistics of trip distances and fares."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from tripmill.functions import wallclock
from tripmill.functions.amounts import finite_or_null, valid_price
from tripmill.functions.picks import total
from tripmill.operators.grouping import count_by, trip_count
from tripmill.operators.ordering import with_running_total
from tripmill.operators.versions import latest_copies

PERCENTILES = (50, 90, 99)


def compute_distance_distribution(
    trips: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute the minimum, maximum and exact nearest-rank percentiles of each city's finite distances.

    Percentiles come from a cumulative histogram, so only distinct distances need sorting.
    """
    km = col("km")
    histogram = count_by(
        trips, "city", finite_or_null("distance_km").alias("km")
    ).withColumn("measured", when(km.isNotNull(), col("trip_count")).otherwise(0))
    percentile_columns = (
        F.min(
            when(col("running_total") * 100 >= col("group_total") * percentile, km)
        ).alias(f"p{percentile}_km")
        for percentile in percentiles
    )
    return (
        with_running_total(histogram, ["city"], ["km"], "measured")
        .groupBy("city")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.sum("measured").alias("measured_trips"),
            F.min(km).alias("min_km"),
            *percentile_columns,
            F.max(km).alias("max_km"),
        )
    )


def monthly_revenue(trips: DataFrame) -> DataFrame:
    """Sum valid fares per city and month, exact to the cent, using the last inserted version of each trip."""
    fares = trips.select(
        "_id",
        "trip_id",
        "city",
        wallclock.month_number().alias("number"),
        valid_price().cast("decimal(8,2)").alias("fare"),
    )
    monthly_totals = (
        latest_copies(fares)
        .groupBy("city", "number")
        .agg(
            trip_count(),
            count("fare").alias("priced_trips"),
            total("fare").cast("decimal(18,2)").alias("revenue_eur"),
        )
    )
    return monthly_totals.select(
        "city",
        wallclock.format_month_number("number").alias("month"),
        "trip_count",
        "priced_trips",
        "revenue_eur",
        try_divide(col("revenue_eur").cast("double"), "priced_trips").alias(
            "avg_price"
        ),
    )
