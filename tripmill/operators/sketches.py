"""Approximate aggregations using bounded-size sketches, where an exact result would shuffle every trip."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tripmill.functions import wallclock
from tripmill.functions.amounts import finite_or_null, valid_distance
from tripmill.operators.grouping import aggregate_grouping_sets, union_all, trip_count
from tripmill.operators.measures import PERCENTILES
from tripmill.operators.trips import filter_not_null

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
RIDER_SKETCH_BITS = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 1000
HEAVY_HITTER_SHARE = 0.001
SAMPLE_ONE_IN = 10

_RIDER_GROUPINGS = {
    "city_month": ["city", "month"],
    "city": ["city"],
    "month": ["month"],
    "all": [],
}
_MERGE_FAN_IN = 256


def rider_sketches(trips: DataFrame) -> DataFrame:
    """Compute the exact `trip_count` and a HyperLogLog `sketch` of riders per city and month."""
    # Hash the ID first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("user_id"), RIDER_SKETCH_BITS).alias("sketch")
    valid_trips = filter_not_null(trips, "user_id", "city", "timestamp")
    monthly_sketches = valid_trips.groupBy(
        "city", wallclock.month_number().alias("month")
    ).agg(trip_count(), sketch)
    return monthly_sketches.withColumn("month", wallclock.format_month_number("month"))


def estimate_distinct_riders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct riders per city and month, per city, per month and overall, from `rider_sketches` alone."""
    merged_sketches = aggregate_grouping_sets(
        sketches,
        _RIDER_GROUPINGS,
        F.sum("trip_count").alias("trip_count"),
        hll_union_agg("sketch").alias("all"),
    )
    # Union the sketch with itself so the estimate depends only on the set of riders, not on update order.
    rider_count = hll_sketch_estimate(hll_union("all", "all")).alias("riders")
    return merged_sketches.select(
        col("grouping").alias("level"), "city", "month", "trip_count", rider_count
    )


def estimate_distance_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of finite distances per city and stored hour, with a rank error of at most 0.1%."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = (
        trips.filter(finite_or_null("distance_km").isNotNull())
        .groupBy("city", "hour")
        .agg(
            count("*").alias("measured_trips"),
            percentile_approx("distance_km", fractions, QUANTILE_ACCURACY).alias(
                "found"
            ),
        )
    )
    percentile_columns = (
        col("found")[index].alias(f"p{percentile}_km")
        for index, percentile in enumerate(percentiles)
    )
    return quantiles.select("city", "hour", "measured_trips", *percentile_columns)


def find_heavy_hitters(
    trips: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find accounts with at least `min_share` of all riders' trips, using frequent-item sketches.

    The count error is at most a tenth of the threshold, so every such account is reported, and none below
    four fifths of the threshold. Only sketches are shuffled, and they are merged in two stages.
    """
    max_error = min_share / 10
    # A frequent-item sketch with m counters has an error of at most 3.5 / m of the row count.
    num_counters = math.ceil(3.5 / max_error)
    max_results = math.ceil(1 / (min_share - 2 * max_error))
    partial_sketches = (
        filter_not_null(trips, "user_id")
        .withColumn("share", spark_partition_id() % _MERGE_FAN_IN)
        .groupBy("share")
        .agg(
            expr(f"approx_top_k_accumulate(user_id, {num_counters})").alias("sketch"),
            trip_count(),
        )
    )
    # Group by a constant so empty input yields no rows. A global aggregation fails with no sketches to merge.
    merged_sketch = partial_sketches.groupBy(lit(0).alias("everyone")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("trip_count").alias("total_trips"),
    )
    candidates = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_results})) AS (user_id, estimated_trips)",
        "total_trips",
    )
    return candidates.filter(
        col("estimated_trips") >= col("total_trips") * (min_share - max_error)
    )


def is_sampled(sample_one_in: int = SAMPLE_ONE_IN, seed: int = 0) -> Column:
    """Check whether a stored trip is sampled by hashing its key, independent of input order and partitioning."""
    return pmod(xxhash64("_id", lit(seed)), lit(sample_one_in)) == 0


def estimate_city_stats(
    trips: DataFrame, sample: DataFrame, sample_one_in: int = SAMPLE_ONE_IN
) -> DataFrame:
    """Return each city's exact trip count with the count and mean valid distance estimated from the sample."""
    from_sample = col("drawn")
    combined = union_all(
        trips.select("city", lit(False).alias("drawn")),
        sample.select("city", lit(True).alias("drawn"), valid_distance().alias("km")),
    )
    return combined.groupBy("city").agg(
        count_if(~from_sample).alias("trip_count"),
        count_if(from_sample).alias("sampled_trips"),
        (count_if(from_sample) * sample_one_in).alias("estimated_trips"),
        avg("km").alias("estimated_distance"),
    )
