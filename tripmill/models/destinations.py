"""Predict destinations from the rider's usual route, falling back to their home zone, then the most popular zone."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, nullif, when

from tripmill.operators.grouping import count_by, sum_by
from tripmill.operators.joins import Lookup
from tripmill.operators.ordering import first_per_group
from tripmill.operators.trips import filter_not_null
from tripmill.operators.zones import FLOW_KEYS
from tripmill.schemas import LONG, TEXT, build_schema
from tripmill.workspace import pin, run_concurrently

# Minimum trip count for a rider's route, or most visited zone, to be treated as habitual.
MIN_HABIT_TRIPS = 2

# Each model table stores the most frequent arrival zone per grouping key, with its supporting trip count.
_GROUPING_KEYS = {
    "route": ["user_id", "city", "zone_start"],
    "home": ["user_id", "city"],
    "baseline": ["city", "zone_start"],
    "fallback": ["city"],
}
TABLES = {
    name: build_schema(
        **dict.fromkeys([*keys, f"{name}_zone"], TEXT), **{f"{name}_trips": LONG}
    )
    for name, keys in _GROUPING_KEYS.items()
}


def fit_destinations(trips: DataFrame) -> dict[str, DataFrame]:
    """Fit the model tables in `TABLES` on trips with a non-null city, start zone and end zone."""
    rider_flows = pin(
        count_by(filter_not_null(trips, *FLOW_KEYS), "user_id", *FLOW_KEYS)
    )
    flows = pin(sum_by(rider_flows.drop("user_id"), FLOW_KEYS))

    # Riders tend to make return trips, so each trip also counts in the reverse direction, provided
    # that its start zone is a known arrival zone.
    forward_flows = filter_not_null(rider_flows, "user_id")
    reverse_flows = forward_flows.withColumns(
        {"zone_start": col("zone_end"), "zone_end": col("zone_start")}
    )
    arrival_zones = Lookup(flows.select("city", "zone_end").distinct())
    bidirectional_flows = forward_flows.unionByName(
        arrival_zones.join(reverse_flows, ["city", "zone_end"], "semi")
    )
    return {
        "route": _most_frequent_destinations(bidirectional_flows, "route"),
        "home": _most_frequent_destinations(bidirectional_flows, "home").filter(
            col("home_trips") >= MIN_HABIT_TRIPS
        ),
        "baseline": _most_frequent_destinations(flows, "baseline"),
        "fallback": _most_frequent_destinations(flows, "fallback"),
    }


def predict_destinations(trips: DataFrame, model: Mapping[str, DataFrame]) -> DataFrame:
    """Add `predicted_zone` and `baseline_zone` (the most frequent arrival zone for the same departure zone)."""
    lookups = run_concurrently(
        trips.sparkSession, *(partial(Lookup, model[name]) for name in _GROUPING_KEYS)
    )
    joined, was_shuffled = trips, False
    for lookup, join_keys in zip(lookups, _GROUPING_KEYS.values(), strict=True):
        if was_shuffled and not lookup.is_small:
            # A large lookup reads the other side twice, so pin it to avoid recomputing the previous join.
            joined = pin(joined)
        joined = lookup.join(joined, join_keys)
        was_shuffled |= not lookup.is_small
    usual_destination = when(col("route_trips") >= MIN_HABIT_TRIPS, col("route_zone"))
    home_destination = nullif("home_zone", "zone_start")
    predicted_zone = coalesce(
        usual_destination,
        home_destination,
        "route_zone",
        "baseline_zone",
        "fallback_zone",
    )
    return joined.select(
        *trips.columns, "baseline_zone", predicted_zone.alias("predicted_zone")
    )


def destination_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the model and baseline accuracy over trips that have a recorded arrival zone."""
    return filter_not_null(predictions, "zone_end").selectExpr(
        "count(*) AS recorded_trips",
        "avg(int(predicted_zone <=> zone_end)) AS model_accuracy",
        "avg(int(baseline_zone <=> zone_end)) AS baseline_accuracy",
    )


def _most_frequent_destinations(flows: DataFrame, table_name: str) -> DataFrame:
    keys = _GROUPING_KEYS[table_name]
    arrival_counts = sum_by(
        flows.select(*keys, "zone_end", "trip_count"), [*keys, "zone_end"]
    )
    top_destinations = first_per_group(
        arrival_counts, keys, [desc("trip_count"), "zone_end"]
    )
    return top_destinations.withColumnsRenamed(
        {"zone_end": f"{table_name}_zone", "trip_count": f"{table_name}_trips"}
    )
