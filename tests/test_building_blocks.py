"""Test the join, ordering and checkpointing helpers used by the operators."""

import random
from collections import Counter
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from tests.compare import assert_rows_equal, rows_of
from tests.samples import create_df, make_trip
from tripmill import workspace
from tripmill.operators import ordering
from tripmill.operators.joins import BROADCAST_LIMIT_SETTING, Lookup


@pytest.fixture(scope="module")
def rows():
    """Return shuffled trips skewed towards one city, including some with a null or empty city."""
    rng = random.Random(1)
    cities = ["hot"] * 12 + ["a", "b", "", None]
    trip_rows = [
        make_trip(key, city=rng.choice(cities), hour=rng.randrange(5))
        for key in range(2000)
    ]
    return rng.sample(trip_rows, len(trip_rows))


@pytest.fixture(scope="module")
def trips(spark, rows):
    return create_df(spark, rows).select("_id", "city", "hour")


@pytest.fixture(scope="module")
def names(spark):
    cities = ["hot", "a", "a", "unused", None]
    return create_df(
        spark, [make_trip(key, city=city) for key, city in enumerate(cities)]
    ).select("city", "trip_id")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("limit", [10, 10_000])
def test_lookup_matches_plain_join_above_and_below_broadcast_limit(
    configure, trips, names, how, limit
):
    configure(BROADCAST_LIMIT_SETTING, str(limit))
    lookup = Lookup(names)
    assert lookup.is_small == (limit == 10_000)
    assert_rows_equal(lookup.join(trips, ["city"], how), trips.join(names, "city", how))


def test_string_length_counts_towards_broadcast_limit(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, "1000")
    assert not Lookup(
        create_df(spark, [make_trip(1, city="x" * 1000)]).select("city")
    ).is_small


def test_large_lookup_distributes_hot_key_across_partitions(as_if_large, trips, names):
    joined_df = Lookup(names).join(trips, ["city"])
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in rows_of(joined_df.select(spark_partition_id()))
    )
    assert max(partition_sizes.values()) < 0.45 * sum(partition_sizes.values())


def test_positions_are_consecutive_across_partitions(as_if_large, rows, trips):
    expected = sorted(rows, key=lambda row: (-row["hour"], row["_id"]))
    actual_df = ordering.with_position(trips, [desc("hour"), "_id"]).select(
        "position", "_id"
    )
    assert_rows_equal(
        actual_df,
        [(position, row["_id"]) for position, row in enumerate(expected, start=1)],
    )


def group_by_city(rows: list[dict]) -> list[list[dict]]:
    sorted_rows = sorted(rows, key=lambda row: row["_id"])
    return [
        [row for row in sorted_rows if row["city"] == city]
        for city in {row["city"] for row in rows}
    ]


def test_running_totals_accumulate_across_partitions(as_if_large, rows, trips):
    expected = []
    for group in group_by_city(rows):
        totals = list(accumulate(row["hour"] for row in group))
        expected += [
            (row["_id"], running_total, totals[-1])
            for row, running_total in zip(group, totals, strict=True)
        ]
    actual_df = ordering.with_running_total(trips, ["city"], ["_id"], "hour")
    assert_rows_equal(actual_df.select("_id", "running_total", "group_total"), expected)


@pytest.mark.parametrize("spread", [False, True])
def test_top_n_per_group(rows, trips, spread):
    expected = [
        (row["_id"], rank)
        for group in group_by_city(rows)
        for rank, row in enumerate(group[:3], start=1)
    ]
    actual_df = ordering.top_n_per_group(
        trips.repartition(5), ["city"], ["_id"], 3, spread
    )
    assert_rows_equal(actual_df.select("_id", "position"), expected)


def test_stage_writes_to_shared_folder(spark, trips):
    shared_folder = spark.conf.get(workspace.SHARED_FOLDER_SETTING)
    assert shared_folder in workspace.get_shared_folder(spark)
    assert all(shared_folder in file for file in workspace.stage(trips).inputFiles())


@pytest.mark.parametrize("keep", [workspace.pin, workspace.stage])
def test_materialized_df_survives_loss_of_executor_state(spark, keep):
    random_uuid = expr("reflect('java.util.UUID', 'randomUUID')").alias("drawn")
    materialized_df = keep(spark.range(20).select(random_uuid).repartition(3))
    expected = rows_of(materialized_df)
    java_context = spark.sparkContext._jsc
    java_context.env().mapOutputTracker().removeOutputsOnExecutor(
        java_context.env().executorId()
    )
    assert not java_context.getPersistentRDDs()
    assert_rows_equal(materialized_df.select("drawn"), expected)


def test_iteration_checkpoint_retains_only_latest_table(spark):
    checkpoint = workspace.IterationCheckpoint(spark)
    df = spark.range(1)
    for _ in range(3):
        df = checkpoint.stage(df.selectExpr("id + 1 AS id"))
    assert rows_of(df) == [(3,)]
    assert len(list(Path(urlparse(df.inputFiles()[0]).path).parents[1].iterdir())) == 1


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_completes_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
