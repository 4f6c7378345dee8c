"""Estimate trip distance from two features: the route (zone pair) and the fare."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

from tripmill.functions.amounts import valid_distance, valid_price
from tripmill.functions.picks import total
from tripmill.operators.grouping import sum_by
from tripmill.operators.joins import Lookup
from tripmill.operators.trips import filter_not_null
from tripmill.schemas import DISTANCE_RANGE_KM, DOUBLE, TEXT, build_schema
from tripmill.workspace import pin

# Assumed relative standard deviation of trip distances on the same route.
ROUTE_SPREAD = 0.2
# Number of global-average pseudo-observations added to each city's regression to regularize small cities.
PRIOR_TRIPS = 3

_ROUTE_KEYS = ["city", "first_zone", "second_zone"]
_REGRESSION_SCHEMA = build_schema(
    mean_km=DOUBLE, base_km=DOUBLE, km_per_eur=DOUBLE, line_variance=DOUBLE
)
MODEL_SCHEMAS = {
    "routes": build_schema(
        city=TEXT,
        first_zone=TEXT,
        second_zone=TEXT,
        route_km=DOUBLE,
        route_variance=DOUBLE,
    ),
    "city_lines": build_schema(build_schema(city=TEXT), _REGRESSION_SCHEMA),
    "common_line": _REGRESSION_SCHEMA,
}
_MOMENTS = {
    "trips": "1",
    "all_km": "km",
    "priced": "nvl2(eur, 1, 0)",
    "eur": "eur",
    "km": "nvl2(eur, km, 0)",
    "eur_eur": "eur * eur",
    "eur_km": "eur * km",
    "km_km": "nvl2(eur, km * km, 0)",
}


def fit_distance_model(trips: DataFrame) -> dict[str, DataFrame]:
    """Fit the model tables in `MODEL_SCHEMAS` on trips with a valid distance, in a single scan."""
    training_trips = filter_not_null(
        _with_features(trips).withColumn("km", valid_distance()), "km"
    )
    moment_sums = (
        total(expr(term)).cast("double").alias(name) for name, term in _MOMENTS.items()
    )
    route_moments = pin(training_trips.groupBy(*_ROUTE_KEYS).agg(*moment_sums))

    route_km = col("all_km") / col("trips")
    route_variance = (ROUTE_SPREAD * route_km) ** 2 * (1 + 1 / col("trips"))
    global_moments = sum_by(route_moments.select(*_MOMENTS), [])
    city_moments = sum_by(route_moments.select("city", *_MOMENTS), ["city"])
    smoothed_moments = city_moments.withColumn(
        "common", global_moments.select(struct("*")).scalar()
    ).selectExpr(
        "city",
        *(
            f"{name} + {PRIOR_TRIPS} * common.{name} / common.trips AS {name}"
            for name in _MOMENTS
        ),
    )
    return {
        "routes": filter_not_null(route_moments, *_ROUTE_KEYS).select(
            *_ROUTE_KEYS,
            route_km.alias("route_km"),
            route_variance.alias("route_variance"),
        ),
        "city_lines": smoothed_moments.select("city", *_regression_from_moments()),
        "common_line": global_moments.select(*_regression_from_moments()),
    }


def estimate_distances(trips: DataFrame, model: Mapping[str, DataFrame]) -> DataFrame:
    """Add `recorded_km` (the distance if valid), `estimated_km` and `filled_km` (the first non-null of the two).

    The route and fare estimates are combined by inverse-variance weighting. If neither is available, the estimate
    falls back to the city mean, then to the global mean. It is null only if the model was fitted on no trips.
    """
    joined = Lookup(model["routes"]).join(_with_features(trips), _ROUTE_KEYS)
    joined = Lookup(model["city_lines"]).join(joined, ["city"])
    joined = joined.withColumn(
        "common", model["common_line"].select(struct("*")).scalar()
    )
    regression = {
        name: coalesce(name, f"common.{name}") for name in _REGRESSION_SCHEMA.names
    }

    route_km = col("route_km")
    fare_km = regression["base_km"] + regression["km_per_eur"] * col("eur")
    fare_weight = col("route_variance") / (
        col("route_variance") + regression["line_variance"]
    )
    raw_estimate = coalesce(
        route_km + fare_weight * (fare_km - route_km),
        route_km,
        fare_km,
        regression["mean_km"],
    )
    min_km, max_km = DISTANCE_RANGE_KM
    estimate = (
        when(raw_estimate < min_km, min_km)
        .when(raw_estimate > max_km, max_km)
        .otherwise(raw_estimate)
    )
    estimates = joined.select(
        *trips.columns,
        valid_distance().alias("recorded_km"),
        estimate.alias("estimated_km"),
    )
    return estimates.withColumn("filled_km", coalesce("recorded_km", "estimated_km"))


def evaluate_distance_model(
    estimates: DataFrame, model: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row with the mean absolute error of the model and of a training-mean baseline."""
    with_baseline = estimates.withColumn(
        "mean_km", model["common_line"].select("mean_km").scalar()
    )
    return with_baseline.selectExpr(
        "count(recorded_km) AS recorded_trips",
        "avg(abs(estimated_km - recorded_km)) AS model_error",
        "avg(abs(mean_km - recorded_km)) AS baseline_error",
    )


def _with_features(trips: DataFrame) -> DataFrame:
    """Add the validated fare and the zone pair, sorted so that both directions share a route key."""
    is_ordered = col("zone_start") <= col("zone_end")
    return trips.withColumns(
        {
            "first_zone": when(is_ordered, col("zone_start")).otherwise(
                col("zone_end")
            ),
            "second_zone": when(is_ordered, col("zone_end")).otherwise(
                col("zone_start")
            ),
            "eur": valid_price(),
        }
    )


def _regression_from_moments() -> list[Column]:
    """Return columns for the least-squares regression of distance on fare. The slope is 0 if all fares are equal."""
    eur, km, eur_eur, eur_km, km_km = (
        try_divide(name, "priced")
        for name in ("eur", "km", "eur_eur", "eur_km", "km_km")
    )
    fare_variance = eur_eur - eur * eur
    covariance = eur_km - eur * km
    slope = when(fare_variance > 1e-9, covariance / fare_variance).otherwise(0.0)
    return [
        (col("all_km") / col("trips")).alias("mean_km"),
        (km - slope * eur).alias("base_km"),
        slope.alias("km_per_eur"),
        greatest(km_km - km * km - slope * covariance, lit(0.0)).alias("line_variance"),
    ]
