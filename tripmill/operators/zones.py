"""Trip aggregations by origin and destination zone within each city."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, desc, lit

from tripmill.functions.amounts import valid_distance
from tripmill.operators.aggregates import DEFAULT_TOP_ZONES
from tripmill.operators.counters import city_zone_counts
from tripmill.operators.grouping import sum_by, trip_count
from tripmill.operators.ordering import top_n_per_group
from tripmill.operators.trips import filter_not_null
from tripmill.workspace import pin

FLOW_KEYS = ("city", "zone_start", "zone_end")


def get_top_zones_per_city(
    trips: DataFrame, limit: int = DEFAULT_TOP_ZONES
) -> DataFrame:
    """Return each city's busiest departure zones, with their individual and cumulative shares of its trips."""
    counts = pin(city_zone_counts(filter_not_null(trips, "city", "zone_start")))
    city_totals = counts.groupBy("city").agg(F.sum("trip_count").alias("city_trips"))
    top_zones = top_n_per_group(counts, ["city"], [desc("trip_count"), "zone"], limit)
    running_total = F.sum("trip_count").over(
        Window.partitionBy("city").orderBy("position")
    )
    return top_zones.join(city_totals, "city").select(
        "city",
        "position",
        "zone",
        "trip_count",
        (col("trip_count") / col("city_trips")).alias("share"),
        (running_total / col("city_trips")).alias("cumulative_share"),
    )


def compute_zone_flows(trips: DataFrame) -> DataFrame:
    """Compute each city's origin-destination matrix: trip count, origin share, reverse count and mean distance."""
    grouped = filter_not_null(trips, *FLOW_KEYS).groupBy(*FLOW_KEYS)
    flows = pin(grouped.agg(trip_count(), avg(valid_distance()).alias("avg_distance")))
    origin_totals = flows.groupBy("city", "zone_start").agg(
        F.sum("trip_count").alias("leaving")
    )
    reverse_flows = flows.selectExpr(
        "city", "zone_end AS zone_start", "zone_start AS zone_end", "trip_count AS back"
    )
    return (
        flows.join(origin_totals, ["city", "zone_start"])
        .join(reverse_flows, list(FLOW_KEYS), "left")
        .select(
            *FLOW_KEYS,
            "trip_count",
            (col("trip_count") / col("leaving")).alias("origin_share"),
            coalesce("back", lit(0)).alias("reverse_count"),
            "avg_distance",
        )
    )


def zone_balance_by_hour(trips: DataFrame) -> DataFrame:
    """Count departures and arrivals per zone and hour of day, with cumulative net arrivals since midnight."""
    zone_events = filter_not_null(trips, *FLOW_KEYS, "timestamp").selectExpr(
        "city",
        "hour(timestamp) AS hour",
        "stack(2, zone_start, 1, 0, zone_end, 0, 1) AS (zone, departures, arrivals)",
    )
    net_arrivals = col("arrivals") - col("departures")
    cumulative_window = Window.partitionBy("city", "zone").orderBy("hour")
    return sum_by(zone_events, ["city", "zone", "hour"]).withColumns(
        {
            "net_arrivals": net_arrivals,
            "cumulative_net": F.sum(net_arrivals).over(cumulative_window),
        }
    )
