"""Tests that models outperform their baselines on holdout data without data leakage."""

import numpy as np
import pytest
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType

from tests.compare import assert_matches_sql, assert_rows_equal, rows_of, run_sql
from tests.samples import create_feed_df, create_df, make_message, make_trip
from tripmill.models import clusters, fares, forecast
from tripmill.plans import learning
from tripmill.queries import estimates
from tripmill.queries.estimates import HOLDOUT_START
from tripmill.schemas import DOUBLE, build_schema
from tripmill.sources.tables import read_input


@pytest.fixture
def folder(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else f"{data_root}/{request.param}"


def parametrize_folders(*folders: str):
    return pytest.mark.parametrize("folder", folders, indirect=True)


def quality(spark, target: str):
    return spark.read.parquet(f"{target}/quality").first()


@parametrize_folders("sf0.01", "sf0.1", "awkward")
def test_forecast_covers_every_hour_and_beats_mean_baseline(spark, folder, target):
    trips_df = read_input(spark, folder, "trips")
    zones_df = read_input(spark, folder, "service_zones")
    forecast_df = learning.forecast_demand(trips_df, zones_df, HOLDOUT_START, target)
    sql = f"""
        SELECT city, strftime(slot, '%Y-%m-%d') AS date, hour(slot)::INT AS hour,
            (SELECT count(*) FROM trips WHERE city = grid.city AND date_trunc('hour', "timestamp") = slot)
                AS actual_trips,
            (SELECT count(*) / 672 FROM trips
             WHERE city = grid.city AND DATE '{HOLDOUT_START}' - "timestamp"::DATE BETWEEN 1 AND 28)
                AS baseline_trips
        FROM (SELECT city, TIMESTAMP '{HOLDOUT_START}' + to_hours(unnest(range(672))) AS slot
              FROM (SELECT DISTINCT city FROM service_zones)) AS grid"""
    assert_matches_sql(forecast_df.drop("predicted_trips"), sql, folder)

    actual, predicted, baseline = np.array(
        rows_of(forecast_df.drop("city", "date", "hour"))
    ).T
    errors = ((predicted - actual) ** 2).sum(), ((baseline - actual) ** 2).sum()
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert quality(spark, target)[1:] == pytest.approx(errors)
    if actual.sum() >= 500:
        assert errors[0] < errors[1] * (0.95 if actual.sum() >= 5000 else 1)


def test_forecast_ignores_holdout_trips_and_is_zero_without_history(spark, awkward_dir):
    trips_df = read_input(spark, awkward_dir, "trips")
    zones_df = read_input(spark, awkward_dir, "service_zones")
    holdout_df = create_df(
        spark,
        [
            make_trip(0, city=city, timestamp=HOLDOUT_START)
            for city in ("Orvelune", "Idle")
        ]
        * 50,
    )
    original_df = forecast.forecast_demand(trips_df, zones_df, HOLDOUT_START).drop(
        "actual_trips"
    )
    augmented_df = forecast.forecast_demand(
        trips_df.union(holdout_df), zones_df, HOLDOUT_START
    ).drop("actual_trips")
    assert_rows_equal(original_df, augmented_df)
    assert rows_of(
        augmented_df.where("city = 'Idle'").select("predicted_trips").distinct()
    ) == [(0.0,)]


def test_fare_model_recovers_coefficients_and_skips_cities_with_insufficient_data(
    spark,
):
    rows = [
        make_trip(0, distance_km=float(km), price_eur=2 + 0.3 * km)
        for km in range(1, 11)
    ]
    rows += [{**row, "city": "Nine trips"} for row in rows[:9]] + [
        make_trip(0, city="One length")
    ] * 20
    trips_df = create_df(spark, rows)
    assert_rows_equal(
        fares.evaluate_fare_model(trips_df, fares.fit_fare_model(trips_df)),
        [("Paris", 10, 2.0, 0.3, 0.0, 0)],
    )


@parametrize_folders("sf0.001", "sf0.1", "awkward")
def test_distance_estimates_are_in_range_and_beat_mean_baseline(
    spark, folder, awkward_dir, target
):
    trips_df = read_input(spark, folder, "trips")
    feed_df = read_input(spark, folder, "trip_feed")
    imputed_df = learning.fill_distances(trips_df, feed_df, target)
    valid_distance_sql = "CASE WHEN distance_km BETWEEN 0.5 AND 50 THEN distance_km END"
    sql = f"SELECT DISTINCT message_id, {valid_distance_sql} AS recorded_km FROM trip_feed"
    assert_matches_sql(imputed_df.select("message_id", "recorded_km"), sql, folder)

    imputed_pdf = imputed_df.toPandas()
    [(mean,)] = rows_of(run_sql(f"SELECT avg({valid_distance_sql}) FROM trips", folder))
    errors = (imputed_pdf.estimated_km - imputed_pdf.recorded_km).abs().mean(), (
        mean - imputed_pdf.recorded_km
    ).abs().mean()
    assert imputed_pdf.estimated_km.between(0.5, 50).all()
    assert imputed_pdf.filled_km.equals(
        imputed_pdf.recorded_km.fillna(imputed_pdf.estimated_km)
    )
    assert quality(spark, target)[1:] == pytest.approx(errors)
    # Distances in the edge-case dataset are random, so skip the baseline comparison there.
    assert folder == awkward_dir or errors[0] < 0.5 * errors[1]


def test_recorded_distance_does_not_leak_into_estimate(spark, data_dir, target):
    feed_df = create_feed_df(
        spark,
        [make_message(i, distance_km=km) for i, km in enumerate([1.0, 40.0, None])],
    )
    imputed_df = learning.fill_distances(
        read_input(spark, data_dir, "trips"), feed_df, target
    )
    assert imputed_df.select("estimated_km").distinct().count() == 1


@pytest.mark.parametrize(
    ("history", "estimate"),
    [([], None), ([make_trip(0, city=None, price_eur=None)], 2.0)],
)
def test_distance_estimate_is_null_only_without_training_data(
    spark, target, history, estimate
):
    imputed_df = learning.fill_distances(
        create_df(spark, history),
        create_feed_df(spark, [make_message(1, distance_km=99.0)]),
        target,
    )
    assert rows_of(imputed_df) == [(1, None, estimate, estimate)]


@parametrize_folders("sf0.01", "sf0.1", "awkward")
def test_predicted_destinations_are_known_zones_and_beat_baseline(
    spark, folder, target
):
    predictions_df = learning.predict_destinations(
        read_input(spark, folder, "trips"), HOLDOUT_START, target
    )
    eligible_trips_sql = "FROM trips WHERE city IS NOT NULL AND zone_start IS NOT NULL"
    training_sql = f"""(SELECT * {eligible_trips_sql} AND zone_end IS NOT NULL AND "timestamp" < '{HOLDOUT_START}')"""
    sql = f"""
        SELECT _id, zone_end,
            (SELECT zone_end FROM {training_sql} WHERE city = trips.city AND zone_start = trips.zone_start
             GROUP BY zone_end ORDER BY count(*) DESC, zone_end LIMIT 1) AS baseline_zone
        {eligible_trips_sql} AND "timestamp" >= '{HOLDOUT_START}'"""
    assert_matches_sql(
        predictions_df.select("_id", "zone_end", "baseline_zone"), sql, folder
    )

    known_zones = dict(
        rows_of(
            run_sql(
                f"SELECT city, list(DISTINCT zone_end) FROM {training_sql} GROUP BY city",
                folder,
            )
        )
    )
    assert all(
        zone in known_zones.get(city, [None])
        for city, zone in rows_of(predictions_df.select("city", "predicted_zone"))
    )
    labelled_pdf = predictions_df.toPandas().dropna(subset="zone_end")
    accuracies = (labelled_pdf.predicted_zone == labelled_pdf.zone_end).mean(), (
        labelled_pdf.baseline_zone == labelled_pdf.zone_end
    ).mean()
    assert quality(spark, target)[1:] == pytest.approx(accuracies)
    assert len(labelled_pdf) < 500 or accuracies[0] >= accuracies[1] + 0.05


def test_holdout_destinations_do_not_leak_into_predictions(
    spark, awkward_dir, as_if_large, tmp_path
):
    trips_df = read_input(spark, awkward_dir, "trips")
    masked_trips_df = trips_df.withColumn(
        "zone_end", expr(f"if(timestamp < '{HOLDOUT_START}', zone_end, NULL)")
    )
    predictions_df = learning.predict_destinations(
        trips_df, HOLDOUT_START, f"{tmp_path}/plain"
    )
    masked_predictions_df = learning.predict_destinations(
        masked_trips_df, HOLDOUT_START, f"{tmp_path}/blind"
    )
    assert_rows_equal(
        predictions_df.drop("zone_end"), masked_predictions_df.drop("zone_end")
    )


def check_centroid_distances(
    points: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    """Assert that the labels form a converged k-means clustering and return each point's distance to its centroid."""
    num_clusters = min(k, len(np.unique(points, axis=0)))
    assert set(labels) == set(range(num_clusters))
    assert len(np.unique(np.column_stack([points, labels]), axis=0)) == len(
        np.unique(points, axis=0)
    )
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(num_clusters)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 1e-6).mean() >= 0.99
    return assigned_distances


@parametrize_folders("sf0.01", "awkward")
def test_zone_clusters(spark, folder):
    hourly_counts_sql = ", ".join(
        f'count(*) FILTER (hour("timestamp") = {hour})' for hour in range(24)
    )
    sql = f"""SELECT city, zone_start, [{hourly_counts_sql}] FROM trips
        WHERE city IS NOT NULL AND zone_start IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL"""
    expected = sorted(rows_of(run_sql(sql, folder)))
    actual = sorted(rows_of(estimates.zone_profile_clusters(spark, folder)))
    assert [row[:4] for row in actual] == [
        (city, zone, sum(hourly_counts), 23 - np.argmax(hourly_counts[::-1]))
        for city, zone, hourly_counts in expected
    ]
    profiles = np.array(
        [
            np.divide(hourly_counts, sum(hourly_counts))
            for _, _, hourly_counts in expected
        ]
    )
    expected_distances = check_centroid_distances(
        profiles, np.array([row[4] for row in actual]), 4
    )
    assert [row[5] for row in actual] == pytest.approx(expected_distances, abs=1e-9)


@parametrize_folders("sf0.01", "awkward")
def test_rider_segments(spark, folder):
    segments_df = estimates.rider_segments(spark, folder)
    sql = """
        SELECT user_id, count(*) AS trip_count,
            avg((hour("timestamp") IN (7, 8, 9, 16, 17, 18))::INT) AS rush_share,
            avg((hour("timestamp") NOT BETWEEN 5 AND 20)::INT) AS night_share,
            avg((isodow("timestamp") > 5)::INT) AS weekend_share
        FROM trips WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY user_id HAVING count(*) >= 5"""
    assert_matches_sql(segments_df.drop("segment"), sql, folder)
    segments_pdf = segments_df.toPandas()
    check_centroid_distances(
        segments_pdf[list(clusters.RIDER_SHARE_COLUMNS)].to_numpy(),
        segments_pdf.segment.to_numpy(),
        3,
    )


@pytest.mark.parametrize("hours", [[8], [8, 8, 9], [8] * 300 + [9, 10, 11]])
def test_cluster_count_matches_distinct_profile_count_up_to_k(spark, target, hours):
    rows = [
        make_trip(0, zone_start=f"z{zone}", timestamp=f"2024-01-01 {hour:02}:00")
        for zone, hour in enumerate(hours)
    ]
    assignments_df = learning.cluster_zones(create_df(spark, rows), target).select(
        "cluster", "peak_hour", "centre_distance"
    )
    centroids = spark.read.parquet(f"{target}/centres").collect()
    assert sorted(row.cluster for row in centroids) == list(range(len(set(hours))))
    assert_rows_equal(
        assignments_df,
        [
            (row.cluster, row.centre.index(1), 0.0)
            for row in centroids
            for _ in range(row.members)
        ],
    )


@pytest.mark.parametrize(
    ("varied", "common"), [(60, 0), (60, 3000), (2, 25_000), (25_000, 0)]
)
def test_kmeans_converges_regardless_of_input_size_or_duplicates(spark, varied, common):
    points = np.vstack(
        [np.random.default_rng(0).random((varied, 2)) ** 3, np.full((common, 2), 0.1)]
    )
    features_df = create_df(
        spark,
        [{"features": point} for point in points],
        build_schema(features=ArrayType(DOUBLE)),
    )
    _, labels, distances = zip(
        *rows_of(clusters.fit_clusters(features_df, 3).assign(features_df)), strict=True
    )
    assert distances == pytest.approx(
        check_centroid_distances(points, np.array(labels), 3), abs=1e-9
    )
