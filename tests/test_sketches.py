"""Tests that approximate results stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from statistics import fmean, pstdev

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import substring

from tests.compare import assert_rows_equal, rows_of, run_sql
from tests.samples import read_rows
from tripmill.operators import sketches
from tripmill.plans import learning
from tripmill.queries import estimates
from tripmill.sources.tables import read_input


@pytest.fixture(params=["sf0.1", "awkward"])
def folder(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else f"{data_root}/{request.param}"


def test_distinct_riders(spark, folder):
    sql = """
        SELECT ['city_month', 'city', 'month', 'all'][grouping(city, month) + 1], city, month,
            count(*), count(DISTINCT user_id)
        FROM (SELECT *, strftime("timestamp", '%Y-%m') AS month FROM trips)
        WHERE user_id IS NOT NULL AND city IS NOT NULL AND month IS NOT NULL GROUP BY CUBE (city, month)"""
    exact = {row[:4]: row[4] for row in rows_of(run_sql(sql, folder))}
    approx = {
        row[:4]: row[4]
        for row in rows_of(estimates.approx_distinct_riders(spark, folder))
    }
    assert approx.keys() == exact.keys()
    assert all(
        abs(approx[key] - rider_count) <= max(0.03 * rider_count, 1)
        for key, rider_count in exact.items()
    )


def test_rider_estimates_ignore_duplicates_and_row_order(spark, data_root):
    trips = read_input(spark, f"{data_root}/sf0.1", "trips").withColumn(
        "city", substring("city", 1, 0)
    )
    baseline = sketches.estimate_distinct_riders(sketches.rider_sketches(trips))
    with_duplicates = sketches.estimate_distinct_riders(
        sketches.rider_sketches(trips.union(trips).repartition(7))
    )
    assert_rows_equal(baseline.drop("trip_count"), with_duplicates.drop("trip_count"))


def test_distance_quantiles(spark, folder):
    groups = defaultdict(list)
    for row in read_rows(folder, "trips"):
        if row["distance_km"] is not None and math.isfinite(row["distance_km"]):
            groups[row["city"], row["hour"]].append(row["distance_km"])
    actual = rows_of(estimates.approx_distance_quantiles(spark, folder))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(values) for key, values in groups.items()
    }
    for city, hour, count, *quantiles in actual:
        values = groups[city, hour]
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in values
            assert sum(value < estimate for value in values) <= math.ceil(
                (probability + 0.002) * count
            )
            assert sum(value <= estimate for value in values) >= math.floor(
                (probability - 0.002) * count
            )


def test_quantiles_stay_accurate_when_merged_across_partitions(spark):
    count = 400_009
    trips = spark.range(count, numPartitions=40).selectExpr(
        "'a' AS city", "1 AS hour", f"double(id * 7919 % {count}) AS distance_km"
    )
    quantiles = sketches.estimate_distance_quantiles(trips).first()[3:]
    assert [value / count for value in quantiles] == pytest.approx(
        [0.5, 0.9, 0.99], abs=0.002
    )


def assert_heavy_hitters(
    actual: list[tuple], exact_counts: Counter, total: int
) -> None:
    reported_users = {user for user, _, _ in actual}
    assert reported_users >= {
        user for user, count in exact_counts.items() if count >= 0.001 * total
    }
    for user, estimate, total_trips in actual:
        assert total_trips == total
        assert exact_counts[user] >= 0.0008 * total
        assert abs(estimate - exact_counts[user]) <= 0.0001 * total


def test_heavy_accounts(spark, folder):
    counts = Counter(
        row["user_id"]
        for row in read_rows(folder, "trips")
        if row["user_id"] is not None
    )
    assert_heavy_hitters(
        rows_of(estimates.approx_heavy_accounts(spark, folder)), counts, counts.total()
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, as_if_large):
    counts = Counter({"shared": 300_000, "just in": 1000, "just out": 799})
    user_case = "CASE WHEN n < 300000 THEN 'shared' WHEN n < 301000 THEN 'just in' WHEN n < 301799 THEN 'just out'"
    numbers = spark.range(1_000_000, numPartitions=6).selectExpr(
        "id * 7919 % 1000000 AS n"
    )
    actual = rows_of(
        sketches.find_heavy_hitters(
            numbers.selectExpr(f"{user_case} ELSE string(n) END AS user_id")
        )
    )
    assert_heavy_hitters(actual, counts, 1_000_000)


def test_sampled_statistics(spark, folder):
    distances_by_city = defaultdict(list)
    for row in read_rows(folder, "trips"):
        distances_by_city[row["city"]].append(row["distance_km"] or 0)
    actual = rows_of(estimates.sampled_city_stats(spark, folder))
    assert {row[0]: row[1] for row in actual} == {
        city: len(values) for city, values in distances_by_city.items()
    }
    for city, count, sample_size, estimated_trips, estimated_distance in actual:
        assert estimated_trips == 10 * sample_size
        assert abs(sample_size - count / 10) <= 1.5 * math.sqrt(count) + 3
        valid_km = [km for km in distances_by_city[city] if 0.5 <= km <= 50]
        if len(valid_km) >= 1000:
            assert abs(estimated_distance - fmean(valid_km)) <= 5 * pstdev(
                valid_km
            ) / math.sqrt(sample_size)


def test_written_sample_is_independent_of_input_partitioning(spark, data_dir, tmp_path):
    trips = read_input(spark, data_dir, "trips")
    stats = learning.sample_trips(trips, f"{tmp_path}/a")
    learning.sample_trips(trips.repartition(5), f"{tmp_path}/b")
    sample = rows_of(spark.read.parquet(f"{tmp_path}/a/sample"))
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/b/sample"), sample)
    assert set(sample) < set(rows_of(trips))
    assert stats.agg(F.sum("sampled_trips")).first()[0] == len(sample)
