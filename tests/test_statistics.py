"""Tests for the standard statistics and dashboard against hand-computed results for seven trips."""

import pytest

from tests.compare import rows_of
from tests.samples import (
    EXPECTED_ORDERED_RESULTS,
    create_df,
    make_seven_trips,
    make_trip,
    write_data_folder,
)
from tripmill.operators import aggregates, dashboard
from tripmill.operators.trips import filter_trips, list_trips
from tripmill.queries import statistics


@pytest.fixture(scope="module")
def trips(spark):
    return create_df(spark, make_seven_trips())


@pytest.mark.parametrize("name", EXPECTED_ORDERED_RESULTS)
def test_standalone_and_shared_scan_results_match(trips, name):
    sort_result = aggregates.RESULT_SPECS[name].ordered
    assert (
        rows_of(sort_result(aggregates.compute_live_result(trips, name)))
        == EXPECTED_ORDERED_RESULTS[name]
    )
    shared_scan_df = aggregates.compute_result_from_totals(
        aggregates.result_totals(trips), name
    )
    assert rows_of(sort_result(shared_scan_df)) == EXPECTED_ORDERED_RESULTS[name]


def test_counts_for_one_city(trips):
    assert sorted(rows_of(aggregates.count_trips_by_hour(trips, "Paris"))) == [
        (8, 2),
        (18, 1),
        (23, 1),
    ]
    assert sorted(rows_of(aggregates.daily_counts(trips, "Lyon"))) == [
        ("2024-02-29", 1),
        ("2024-03-04", 1),
    ]


def test_live_series_are_sorted(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, {"trips": make_seven_trips()})
    assert (
        rows_of(statistics.daily_counts(spark, data_dir))
        == EXPECTED_ORDERED_RESULTS["daily"]
    )
    assert (
        rows_of(statistics.hourly_counts(spark, data_dir))
        == EXPECTED_ORDERED_RESULTS["rush_hours"]
    )
    assert (
        rows_of(statistics.zone_counts(spark, data_dir))
        == EXPECTED_ORDERED_RESULTS["top_zones"]
    )
    assert rows_of(statistics.hourly_counts_city(spark, data_dir, "Paris")) == [
        (8, 2),
        (18, 1),
        (23, 1),
    ]
    assert rows_of(statistics.daily_counts_city(spark, data_dir, "Lyon")) == [
        ("2024-02-29", 1),
        ("2024-03-04", 1),
    ]


def test_ranks_cities_by_trip_count_with_half_even_rounding(trips):
    ranked_df = aggregates.rank_cities(
        aggregates.compute_city_stats(trips, half_even=True)
    )
    assert rows_of(ranked_df) == [
        ("Paris", 10.12, 4, 1),
        ("Lyon", 40.0, 2, 2),
        ("Bordeaux", 0.5, 1, 3),
    ]


@pytest.mark.parametrize(
    ("limit", "zones"),
    [
        (0, []),
        (1, ["Zone A"]),
        *((limit, ["Zone A", "Zone B", "Zone C"]) for limit in (99, 10**9)),
    ],
)
def test_top_zones_applies_limit_even_with_ties(trips, limit, zones):
    assert [
        row[0]
        for row in rows_of(
            aggregates.top_zones(aggregates.count_trips_by_zone(trips), limit)
        )
    ] == zones


def test_top_zones_rejects_negative_limit(trips):
    with pytest.raises(ValueError, match="negative"):
        aggregates.top_zones(aggregates.count_trips_by_zone(trips), -1)


@pytest.mark.parametrize(
    ("city", "date", "count"),
    [
        (None, None, 7),
        ("", "", 7),
        ("Paris", "", 4),
        (None, "2024-02-29", 2),
        ("Paris", "2024-02-29", 1),
    ]
    + [("paris", None, 0), (None, "28/02/2024", 0)],
)
def test_filters_match_exact_text(trips, city, date, count):
    assert filter_trips(trips, city, date).count() == count


@pytest.mark.parametrize("limit", [-1, 0, 1001])
def test_list_trips_rejects_out_of_range_limit(trips, limit):
    with pytest.raises(ValueError, match="1 to 1000"):
        list_trips(trips, limit=limit)


def test_list_trips_sorts_nulls_last_and_drops_key_column(spark):
    rows = [
        make_trip(1, timestamp=None),
        make_trip(2, trip_id=None),
        make_trip(4, trip_id="t"),
        make_trip(3, trip_id="t"),
    ]
    result_df = list_trips(
        create_df(spark, [{**row, "user_id": row["_id"]} for row in rows]), limit=1000
    )
    assert "_id" not in result_df.columns
    assert rows_of(result_df.select("position", "user_id")) == [
        (1, "0003"),
        (2, "0004"),
        (3, "0002"),
        (4, "0001"),
    ]


def test_headline_distance_is_mean_of_city_means(trips):
    assert rows_of(
        dashboard.headline_figures(aggregates.compute_city_stats(trips))
    ) == [(7, 3, 16.9, "Paris", "Lyon")]


def test_city_selection_affects_only_peak_hour_and_ties_use_latest_hour(trips):
    peak_hours = {"": 18, "Bordeaux": 12, "Lyon": 18, "Paris": 8}
    expected = [
        (selection, 7, 3, 16.9, peak_hour, "Paris")
        for selection, peak_hour in peak_hours.items()
    ]
    assert sorted(rows_of(dashboard.build_dashboard_summary(trips))) == expected


def test_last_days_counts_only_dates_with_trips(trips):
    assert (
        rows_of(dashboard.last_days(aggregates.daily_counts(trips), 3))
        == EXPECTED_ORDERED_RESULTS["daily"][1:]
    )


def test_zone_shares_are_relative_to_displayed_zones(trips):
    shares = dashboard.compute_zone_shares(aggregates.count_trips_by_zone(trips), 2)
    assert rows_of(shares) == [("Zone A", 3, 1, 0.5), ("Zone B", 3, 2, 0.5)]
