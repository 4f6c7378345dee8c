"""Zone clustering and rider segmentation, using k-means on departure time features."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    expr,
    from_json,
    get,
    lit,
    max_by,
    sqrt,
    transform,
    zip_with,
)

from tripmill.functions import wallclock
from tripmill.functions.picks import peak_hour
from tripmill.operators.grouping import count_by, trip_count
from tripmill.operators.trips import filter_not_null

NUM_ZONE_CLUSTERS = 4
NUM_RIDER_SEGMENTS = 3
MIN_REGULAR_RIDER_TRIPS = 5
RIDER_SHARE_COLUMNS = ("rush_share", "night_share", "weekend_share")

_MAX_ITERATIONS = 2**31 - 1

Centroids = Sequence[Sequence[float]]


@dataclass(frozen=True)
class Clusters:
    """A fitted k-means model. Points are assigned to the nearest of `anchors`; `centres` are the exact cluster means."""

    anchors: Centroids
    centres: Centroids

    def assign(self, points: DataFrame) -> DataFrame:
        """Add each point's zero-based `cluster` and its Euclidean `centre_distance`."""
        assigned = _with_nearest_cluster(points, self.anchors)
        return assigned.withColumn(
            "centre_distance",
            _distance_to(get(_centroids_literal(self.centres), "cluster")),
        )


def build_zone_features(trips: DataFrame) -> DataFrame:
    """Return each departure zone's trip count, peak hour and `features`, its share of trips per hour of the day."""
    valid_trips = filter_not_null(trips, "city", "zone_start", "timestamp")
    hourly_counts = count_by(
        valid_trips,
        "city",
        col("zone_start").alias("zone"),
        F.hour("timestamp").alias("hour"),
    )
    shares_sql = ", ".join(
        f"sum(if(hour = {hour}, trip_count, 0)) / sum(trip_count)" for hour in range(24)
    )
    return hourly_counts.groupBy("city", "zone").agg(
        F.sum("trip_count").alias("trip_count"),
        peak_hour().alias("peak_hour"),
        expr(f"array({shares_sql})").alias("features"),
    )


def build_rider_features(
    trips: DataFrame, min_trips: int = MIN_REGULAR_RIDER_TRIPS
) -> DataFrame:
    """Return each regular rider's trip count and `RIDER_SHARE_COLUMNS`, with the shares also in a `features` array."""
    hour = F.hour("timestamp")
    conditions = (
        hour.isin(*wallclock.RUSH_HOURS),
        hour.isin(*wallclock.NIGHT_HOURS),
        wallclock.is_weekend(),
    )
    shares = (
        (count_if(condition) / count("*")).alias(name)
        for name, condition in zip(RIDER_SHARE_COLUMNS, conditions, strict=True)
    )
    riders = (
        filter_not_null(trips, "user_id", "timestamp")
        .groupBy("user_id")
        .agg(trip_count(), *shares)
    )
    return riders.filter(col("trip_count") >= min_trips).withColumn(
        "features", array(*RIDER_SHARE_COLUMNS)
    )


def fit_clusters(points: DataFrame, num_clusters: int, seed: int = 0) -> Clusters:
    """Fit `num_clusters` clusters on `features`, or fewer if there are not enough distinct points.

    Spark's k-means initialises the centroids from all points and runs to convergence. It may leave a cluster empty,
    so Lloyd iterations follow until no cluster is empty and no assignment changes. Call `pin` on `points` first.
    """
    centroids = _fit_centroids(points.select("features"), num_clusters, seed)
    candidate = None
    if not centroids:
        return Clusters([], [])
    while True:
        new_centroids, num_reassigned, can_split = _run_lloyd_iteration(
            points, centroids, candidate.anchors if candidate else centroids
        )
        if candidate and not num_reassigned:
            return candidate
        candidate = (
            Clusters(centroids, new_centroids)
            if len(new_centroids) == len(centroids)
            else None
        )
        if len(new_centroids) < num_clusters and can_split:
            candidate = None
            new_centroids = [
                *new_centroids,
                _find_farthest_point(points, new_centroids),
            ]
        elif candidate and max(map(math.dist, centroids, new_centroids)) < 1e-9:
            return candidate
        centroids = new_centroids


def summarise_clusters(assigned: DataFrame, clusters: Clusters) -> DataFrame:
    """Return one row per cluster, with its number of `members` and its `centre`."""
    sizes = assigned.groupBy("cluster").agg(count("*").alias("members"))
    return sizes.withColumn(
        "centre", get(_centroids_literal(clusters.centres), "cluster")
    )


def _fit_centroids(features: DataFrame, num_clusters: int, seed: int) -> Centroids:
    """Fit initial centroids. Spark's k-means fails unless its initialisation finds `num_clusters` distinct points."""
    distinct_rows = features.distinct().take(num_clusters + 1)
    if len(distinct_rows) <= num_clusters or num_clusters == 1:
        return sorted(row.features for row in distinct_rows)[:num_clusters]
    kmeans = KMeans(
        k=num_clusters,
        initSteps=num_clusters + 1,
        seed=seed,
        tol=1e-9,
        maxIter=_MAX_ITERATIONS,
    )
    model = kmeans.fit(features.select(array_to_vector("features").alias("features")))
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _run_lloyd_iteration(
    points: DataFrame, centroids: Centroids, prev_centroids: Centroids
) -> tuple[Centroids, int, bool]:
    """Assign each point to its nearest centroid and recompute the cluster means.

    Returns the means of the non-empty clusters, the number of points whose assignment differs from that under
    `prev_centroids`, and whether any cluster contains more than one distinct point.
    """
    assigned = _with_nearest_cluster(
        _with_nearest_cluster(points, prev_centroids).withColumnRenamed(
            "cluster", "before"
        ),
        centroids,
    )
    coordinates = assigned.selectExpr(
        "cluster", "before", "posexplode(features) AS (axis, value)"
    )
    summary = coordinates.groupBy("cluster", "axis").agg(
        avg("value").alias("mean"),
        count_if(col("cluster") != col("before")).alias("moved"),
        (F.min("value") < F.max("value")).alias("varies"),
    )
    rows = sorted(summary.collect())
    means = [
        [row.mean for row in group]
        for _, group in groupby(rows, lambda row: row.cluster)
    ]
    return (
        means,
        sum(row.moved for row in rows if row.axis == 0),
        any(row.varies for row in rows),
    )


def _find_farthest_point(points: DataFrame, centroids: Centroids) -> list[float]:
    nearest_distance = array_min(transform(_centroids_literal(centroids), _distance_to))
    return points.agg(max_by("features", nearest_distance)).first()[0]


def _with_nearest_cluster(points: DataFrame, centroids: Centroids) -> DataFrame:
    with_distances = points.withColumn(
        "distances", transform(_centroids_literal(centroids), _distance_to)
    )
    nearest_cluster = expr("int(array_position(distances, array_min(distances)) - 1)")
    return with_distances.withColumn("cluster", nearest_cluster).drop("distances")


def _distance_to(centre: Column) -> Column:
    diffs = zip_with("features", centre, lambda x, y: x - y)
    return sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))


def _centroids_literal(centroids: Centroids) -> Column:
    return from_json(lit(json.dumps(centroids)), "array<array<double>>")
