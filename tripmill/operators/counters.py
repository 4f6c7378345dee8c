"""Compute and maintain the two running counters: trips per city and hour, and departures per city and zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tripmill.operators.aggregates import with_zone
from tripmill.operators.grouping import (
    aggregate_grouping_sets,
    count_by,
    union_all,
    sum_by,
    trip_count,
)

COUNTER_KEYS = {
    "trips_by_hour": ["city", "date", "hour"],
    "trips_by_zone": ["city", "zone"],
}
# Keys of the table that combines both counters. Key columns that a counter does not use are null.
COMBINED_COUNTER_KEYS = ["counter_name", "city", "date", "hour", "zone"]


def city_hour_counts(trips: DataFrame) -> DataFrame:
    """Count trips per city, date and hour. Supports batch and streaming DataFrames."""
    return count_by(trips, *COUNTER_KEYS["trips_by_hour"])


def city_zone_counts(trips: DataFrame) -> DataFrame:
    """Count departures per city and zone. Supports batch and streaming DataFrames."""
    return count_by(with_zone(trips), *COUNTER_KEYS["trips_by_zone"])


def joint_counts(trips: DataFrame) -> DataFrame:
    """Compute both counters in a single scan, keyed by `COMBINED_COUNTER_KEYS`."""
    counts = aggregate_grouping_sets(with_zone(trips), COUNTER_KEYS, trip_count())
    return counts.withColumnRenamed("grouping", "counter_name").select(
        *COMBINED_COUNTER_KEYS, "trip_count"
    )


def select_counter(counters: DataFrame, name: str) -> DataFrame:
    """Select one counter from a table keyed by `COMBINED_COUNTER_KEYS`."""
    return counters.filter(col("counter_name") == name).select(
        *COUNTER_KEYS[name], "trip_count"
    )


def replay_log(log: DataFrame) -> DataFrame:
    """Rebuild the counters from a log, keyed by `COMBINED_COUNTER_KEYS`, with their `last_update` timestamp.

    Each increment logged strictly after its counter's latest truncation adds one.
    """
    name = col("counter_name")
    logged_at = col("logged_at")
    max_timestamps = (
        F.max(when(name == counter, logged_at)).alias(counter)
        for counter in COUNTER_KEYS
    )
    truncations = (
        log.filter(col("entry_kind") == "truncate")
        .agg(struct(*max_timestamps))
        .scalar()
    )
    truncated_at = coalesce(
        *(when(name == counter, truncations[counter]) for counter in COUNTER_KEYS)
    )
    increments = log.filter(
        (col("entry_kind") == "increment") & name.isin(*COUNTER_KEYS)
    )
    active_increments = increments.filter(coalesce(logged_at > truncated_at, lit(True)))

    masked_keys = {
        key: when(
            name.isin(
                [counter for counter, keys in COUNTER_KEYS.items() if key in keys]
            ),
            col(key),
        )
        for key in COMBINED_COUNTER_KEYS[1:]
    }
    grouped = active_increments.withColumns(masked_keys).groupBy(*COMBINED_COUNTER_KEYS)
    return grouped.agg(trip_count(), F.max(logged_at).alias("last_update"))


def align_counters(keys: list[str], **counters: DataFrame) -> DataFrame:
    """Return one row per key found in any counter, with one count column per counter. Missing counts are 0."""
    counter_dfs = (
        df.select(*keys, col("trip_count").alias(name)) for name, df in counters.items()
    )
    return sum_by(union_all(*counter_dfs).fillna(0, list(counters)), keys)


def compare_counters(counters: DataFrame, trips: DataFrame) -> DataFrame:
    """Reconcile counters with trips, returning `counted`, `expected` and `adjustment` per `COMBINED_COUNTER_KEYS`."""
    aligned = align_counters(
        COMBINED_COUNTER_KEYS, counted=counters, expected=joint_counts(trips)
    )
    return aligned.withColumn("adjustment", col("expected") - col("counted"))


def roll_up_counters(hour_counters: DataFrame, zone_counters: DataFrame) -> DataFrame:
    """Roll up the counters by (city, date), (city, hour), city, and zone, without reading trips."""
    total_count = F.sum("trip_count").alias("trip_count")
    rollups = union_all(
        aggregate_grouping_sets(
            hour_counters,
            {"date": ["city", "date"], "hour": ["city", "hour"]},
            total_count,
        ),
        aggregate_grouping_sets(
            zone_counters, {"city": ["city"], "zone": ["zone"]}, total_count
        ),
    )
    label = coalesce("date", col("hour").cast("string"), "zone")
    return rollups.select(
        col("grouping").alias("level"), "city", label.alias("label"), "trip_count"
    )
