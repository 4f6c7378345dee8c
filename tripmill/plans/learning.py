"""Jobs that fit models or summaries on trips, save them under `target`, and compute results from the saved copy."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripmill.functions.wallclock import timestamp_ntz_literal
from tripmill.models import clusters, destinations, distances, fares, forecast
from tripmill.operators import sketches
from tripmill.operators.trips import filter_not_null
from tripmill.operators.versions import distinct_messages
from tripmill.sources.tables import load_tables, save_table, save_tables
from tripmill.workspace import pin

log = logging.getLogger(__name__)


def forecast_demand(
    trips: DataFrame, service_zones: DataFrame, start_date: str, target: str
) -> DataFrame:
    """Write a four-week `forecast` from `start_date` for the served cities, along with its `quality` metrics."""
    saved = save_table(
        forecast.forecast_demand(trips, service_zones, start_date), target, "forecast"
    )
    _write_quality_report(forecast.evaluate_forecast(saved), target)
    return saved


def learn_fares(trips: DataFrame, target: str) -> DataFrame:
    """Fit per-city fare models, write them to `fares`, and return them with their outlier counts."""
    return fares.evaluate_fare_model(
        trips, save_table(fares.fit_fare_model(trips), target, "fares")
    )


def fill_distances(trips: DataFrame, feed: DataFrame, target: str) -> DataFrame:
    """Fit a distance model on `trips`, then write `estimates` for each feed message and `quality` metrics."""
    save_tables(distances.fit_distance_model(trips), f"{target}/model")
    model = load_tables(trips.sparkSession, f"{target}/model", distances.MODEL_SCHEMAS)
    model_inputs = feed.select(
        "message_id", "city", "zone_start", "zone_end", "distance_km", "price_eur"
    )
    estimates = distances.estimate_distances(distinct_messages(model_inputs), model)
    saved = save_table(
        estimates.select("message_id", "recorded_km", "estimated_km", "filled_km"),
        target,
        "estimates",
    )
    _write_quality_report(distances.evaluate_distance_model(saved, model), target)
    return saved


def predict_destinations(trips: DataFrame, cutoff: str, target: str) -> DataFrame:
    """Train on trips before `cutoff`, then write `predictions` and `quality` metrics for trips at or after it."""
    eligible_trips = filter_not_null(trips, "city", "zone_start")
    is_train = col("timestamp") < timestamp_ntz_literal(cutoff)
    save_tables(
        destinations.fit_destinations(eligible_trips.filter(is_train)),
        f"{target}/model",
    )
    model = load_tables(trips.sparkSession, f"{target}/model", destinations.TABLES)
    test_trips = eligible_trips.filter(~is_train).select(
        "_id", "user_id", "city", "zone_start", "zone_end"
    )
    saved = save_table(
        destinations.predict_destinations(test_trips, model), target, "predictions"
    )
    _write_quality_report(destinations.destination_accuracy(saved), target)
    return saved


def cluster_zones(
    trips: DataFrame, target: str, num_clusters: int = clusters.NUM_ZONE_CLUSTERS
) -> DataFrame:
    """Cluster zones by their time-of-day demand profile and write the centroids to `centres`."""
    return _fit_clusters(clusters.build_zone_features(trips), num_clusters, target)


def segment_riders(
    trips: DataFrame, target: str, num_segments: int = clusters.NUM_RIDER_SEGMENTS
) -> DataFrame:
    """Segment regular riders by when they travel and write the centroids to `centres`."""
    riders = _fit_clusters(clusters.build_rider_features(trips), num_segments, target)
    return riders.withColumnRenamed("cluster", "segment").drop("centre_distance")


def count_riders(trips: DataFrame, target: str) -> DataFrame:
    """Write `rider_sketches` per city and month, and use only those to estimate distinct riders at every level."""
    return sketches.estimate_distinct_riders(
        save_table(sketches.rider_sketches(trips), target, "rider_sketches")
    )


def sample_trips(
    trips: DataFrame, target: str, one_in: int = sketches.SAMPLE_ONE_IN
) -> DataFrame:
    """Write a deterministic `sample` of the trips and return city statistics estimated from it."""
    sample = save_table(trips.filter(sketches.is_sampled(one_in)), target, "sample")
    return sketches.estimate_city_stats(trips, sample, one_in)


def _fit_clusters(features: DataFrame, num_clusters: int, target: str) -> DataFrame:
    features = pin(features)
    model = clusters.fit_clusters(features, num_clusters)
    assignments = model.assign(features)
    save_table(clusters.summarise_clusters(assignments, model), target, "centres")
    return assignments.drop("features")


def _write_quality_report(metrics: DataFrame, target: str) -> None:
    log.info("%s: %s", target, save_table(metrics, target, "quality").first().asDict())
