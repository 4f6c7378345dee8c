"""Approximate queries and ML models. Where a result has no reference SQL, the tests measure its error."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators import sketches
from tripmill.plans import learning
from tripmill.sources.tables import read_input
from tripmill.workspace import new_scratch_path

# Models are trained on trips before this date and evaluated on trips on or after it.
HOLDOUT_START = "2024-06-03"


def approx_distinct_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct riders per city and month, with totals, using mergeable sketches."""
    return learning.count_riders(
        read_input(spark, data_dir, "trips"), new_scratch_path(spark, "riders")
    )


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of trip distance per city and hour of day."""
    return sketches.estimate_distance_quantiles(read_input(spark, data_dir, "trips"))


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts with at least 0.1% of all trips, which are probably shared accounts."""
    return sketches.find_heavy_hitters(read_input(spark, data_dir, "trips"))


def sampled_city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate city statistics from a reproducible 10% sample."""
    return learning.sample_trips(
        read_input(spark, data_dir, "trips"), new_scratch_path(spark, "sample")
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Forecast four weeks of hourly demand for each served city, alongside the actuals."""
    trips = read_input(spark, data_dir, "trips")
    zones = read_input(spark, data_dir, "service_zones")
    forecast = learning.forecast_demand(
        trips, zones, holdout_start, new_scratch_path(spark, "forecast")
    )
    return forecast.drop("baseline_trips")


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each city's base fare and price per kilometre, and count outlier fares."""
    return learning.learn_fares(
        read_input(spark, data_dir, "trips"), new_scratch_path(spark, "fares")
    )


FARE_MODEL_SQL = """
WITH priced AS (
    SELECT * FROM trips WHERE city IS NOT NULL AND distance_km BETWEEN 0.5 AND 50 AND price_eur BETWEEN 1 AND 25),
lines AS (
    SELECT city, regr_intercept(price_eur, distance_km) AS base_eur,
        regr_slope(price_eur, distance_km) AS eur_per_km
    FROM priced GROUP BY city HAVING count(*) >= 10 AND count(DISTINCT distance_km) > 1),
misses AS (
    SELECT city, base_eur, eur_per_km, price_eur - base_eur - eur_per_km * distance_km AS residual,
        sqrt(avg(residual * residual) OVER (PARTITION BY city)) AS rmse_eur
    FROM priced JOIN lines USING (city))
SELECT city, count(*) AS trip_count, base_eur, eur_per_km, rmse_eur,
    count(*) FILTER (abs(residual) > 3 * rmse_eur AND abs(residual) > 0.01) AS odd_fares
FROM misses GROUP BY city, base_eur, eur_per_km, rmse_eur
"""


def distance_estimation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a distance model on stored trips, and impute missing or invalid distances in the feed."""
    trips = read_input(spark, data_dir, "trips")
    feed = read_input(spark, data_dir, "trip_feed")
    return learning.fill_distances(trips, feed, new_scratch_path(spark, "distances"))


def destination_prediction(
    spark: SparkSession, data_dir: str, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Train a destination model, and predict the arrival zone of holdout trips."""
    trips = read_input(spark, data_dir, "trips")
    predictions = learning.predict_destinations(
        trips, holdout_start, new_scratch_path(spark, "destinations")
    )
    return predictions.selectExpr(
        "_id", "zone_end AS actual_zone", "baseline_zone", "predicted_zone"
    )


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their daily demand profile."""
    return learning.cluster_zones(
        read_input(spark, data_dir, "trips"), new_scratch_path(spark, "zone-kinds")
    )


def rider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regular riders into three segments by when they travel."""
    return learning.segment_riders(
        read_input(spark, data_dir, "trips"), new_scratch_path(spark, "segments")
    )
