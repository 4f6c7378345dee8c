"""Per-city fare model: a least-squares regression of price on distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    covar_pop,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    var_pop,
)

from tripmill.operators.grouping import trip_count
from tripmill.operators.joins import Lookup
from tripmill.operators.trips import filter_not_null
from tripmill.schemas import DISTANCE_RANGE_KM, PRICE_RANGE_EUR

MIN_TRIPS = 10
# A fare is an outlier if its absolute residual exceeds both this multiple of the RMSE and one cent.
OUTLIER_RMSE_MULTIPLIER = 3
OUTLIER_MIN_RESIDUAL_EUR = 0.01


def fit_fare_model(trips: DataFrame) -> DataFrame:
    """Fit `base_eur`, `eur_per_km` and `rmse_eur` for each city with enough trips and non-constant distances."""
    price = col("price_eur")
    distance = col("distance_km")
    slope = regr_slope(price, distance)
    residual_variance = var_pop(price) - slope * covar_pop(price, distance)
    regressions = (
        _filter_valid_fares(trips)
        .groupBy("city")
        .agg(
            trip_count(),
            regr_intercept(price, distance).alias("base_eur"),
            slope.alias("eur_per_km"),
            sqrt(greatest(residual_variance, lit(0.0))).alias("rmse_eur"),
            (F.min(distance) < F.max(distance)).alias("varies"),
        )
    )
    return regressions.filter((col("trip_count") >= MIN_TRIPS) & col("varies")).drop(
        "varies"
    )


def evaluate_fare_model(trips: DataFrame, model: DataFrame) -> DataFrame:
    """Evaluate the fitted model on trips, returning the RMSE and outlier count (`odd_fares`) per city."""
    residual = col("price_eur") - (
        col("base_eur") + col("eur_per_km") * col("distance_km")
    )
    outlier_threshold = greatest(
        OUTLIER_RMSE_MULTIPLIER * col("rmse_eur"), lit(OUTLIER_MIN_RESIDUAL_EUR)
    )
    return (
        Lookup(model)
        .join(_filter_valid_fares(trips), ["city"], "inner")
        .groupBy("city")
        .agg(
            trip_count(),
            F.max("base_eur").alias("base_eur"),
            F.max("eur_per_km").alias("eur_per_km"),
            sqrt(avg(residual * residual)).alias("rmse_eur"),
            count_if(F.abs(residual) > outlier_threshold).alias("odd_fares"),
        )
    )


def _filter_valid_fares(trips: DataFrame) -> DataFrame:
    is_valid = col("distance_km").between(*DISTANCE_RANGE_KM) & col(
        "price_eur"
    ).between(*PRICE_RANGE_EUR)
    return (
        filter_not_null(trips, "city")
        .filter(is_valid)
        .select("city", "distance_km", "price_eur")
    )
