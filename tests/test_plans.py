"""Tests for scans, shuffles and broadcasts in the queries' physical plans."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from tripmill.operators import aggregates, counters, quality, versions
from tripmill.operators.joins import BROADCAST_LIMIT_SETTING
from tripmill.queries import get_query_catalogue
from tripmill.sources import store
from tripmill.sources.tables import read_input

QUERIES = get_query_catalogue()


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure("spark.sql.maxMetadataStringLength", "1000")


@pytest.fixture
def trips(spark, data_dir):
    return read_input(spark, data_dir, "trips")


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", fields))
        for fields in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def has_map_side_reduction(plan: str) -> bool:
    """Return whether the scan stage performs a partial aggregation or a partial top-1 window group limit."""
    return bool(
        re.search(
            r"partial_|WindowGroupLimit .*, 1, Partial", plan.rpartition("Exchange ")[2]
        )
    )


def get_pushed_equality_columns(plan: str) -> set[str]:
    return set(re.findall(r"EqualTo\((\w+),", plan))


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("count_trips", "", 1),
        ("daily_counts", "date", 2),
        ("hourly_counts_city", "city hour", 2),
        ("weekday_counts", "city day_of_week", 1),
        ("top_zones", "zone_start", 1),
        ("headline_figures", "city distance_km", 2),
        ("demand_cube", "city day_of_week hour distance_km", 2),
        ("daily_city_trend", "city timestamp", 2),
        ("service_gaps", "city timestamp", 2),
        ("monthly_revenue", "_id trip_id city timestamp price_eur", 2),
        ("zone_balance_by_hour", "city zone_start zone_end timestamp", 2),
        ("rider_profiles", "user_id city zone_start distance_km timestamp", 2),
        ("approx_heavy_accounts", "user_id", 2),
    ],
)
def test_query_uses_single_column_pruned_scan_with_map_side_reduction(
    spark, data_dir, name, columns, shuffles
):
    plan = get_query_plan(QUERIES[name].run(spark, data_dir))
    assert get_scanned_columns(plan) == [set(columns.split())]
    assert plan.count("Exchange ") == shuffles
    assert has_map_side_reduction(plan)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("filter_date", "date"),
        ("filter_city_date", "city date"),
        ("daily_counts_city", "city"),
        ("list_trips", "city"),
    ],
)
def test_query_filters_are_pushed_down(spark, data_dir, name, columns):
    assert get_pushed_equality_columns(
        get_query_plan(QUERIES[name].run(spark, data_dir))
    ) == set(columns.split())


def test_store_filters_are_pushed_down(spark, trips, target):
    store.write_store(trips, target)
    assert get_pushed_equality_columns(
        get_query_plan(store.read_store(spark, target, "Orvelune", "2024-05-18"))
    ) == {"city", "date"}


@pytest.mark.parametrize("name", ["top_zones", "last_days", "list_trips"])
def test_top_n_queries_avoid_global_sort(spark, data_dir, name):
    plan = get_query_plan(QUERIES[name].run(spark, data_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("operator", [aggregates.result_totals, counters.joint_counts])
def test_multiple_aggregates_share_one_scan_and_one_shuffle(trips, operator):
    plan = get_query_plan(operator(trips))
    assert (plan.count("FileScan"), plan.count("Exchange ")) == (1, 1)
    assert has_map_side_reduction(plan)


@pytest.mark.parametrize(
    ("operator", "table"),
    [
        (versions.latest_copies, "trips"),
        (versions.earliest_messages, "trip_feed"),
        (versions.latest_messages, "trip_feed"),
        (versions.distinct_messages, "trip_feed"),
    ],
)
def test_deduplication_uses_map_side_reduction(spark, data_dir, operator, table):
    plan = get_query_plan(
        operator(read_input(spark, data_dir, table)).filter("city IS NOT NULL")
    )
    assert plan.count("Exchange ") == 1
    assert has_map_side_reduction(plan)


def test_json_is_parsed_once_without_python_udfs(spark, data_dir):
    plan = get_query_plan(
        quality.parse_trip_lines(read_input(spark, data_dir, "trip_export"))
    )
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


def test_service_zones_are_broadcast_only_within_threshold(spark, data_dir, configure):
    feed_df = read_input(spark, data_dir, "trip_feed")
    zones_df = read_input(spark, data_dir, "service_zones")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        get_query_plan(quality.validate_messages(feed_df, zones_df)).count(
            "SortMergeJoin"
        )
        == 0
    )
    configure(BROADCAST_LIMIT_SETTING, "1000")
    assert (
        get_query_plan(quality.validate_messages(feed_df, zones_df)).count(
            "SortMergeJoin"
        )
        == 3
    )
