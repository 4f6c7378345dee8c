"""Tests for order-dependent trip operators, including dense timelines that span partitions."""

import random
from datetime import timedelta

import pytest

from tests.compare import assert_matches_sql, assert_rows_equal, rows_of
from tests.samples import to_datetime, create_df, make_trip, write_data_folder
from tripmill.operators import demand, riders
from tripmill.queries.riders import RIDER_JOURNEYS_SQL, rider_journeys

START = to_datetime("2024-03-30 21:00")


def test_single_journey_can_span_all_partitions(spark, as_if_large):
    rows = [
        make_trip(key, zone_end="A", timestamp=START + timedelta(hours=key))
        for key in range(500)
    ]
    journey = ("0000", "u", "Paris", "A", "A", START, rows[-1]["timestamp"], 500)
    assert rows_of(riders.build_rider_journeys(create_df(spark, rows))) == [journey]


@pytest.mark.parametrize("spread_minutes", [1, 20_000])
def test_skewed_user_journeys_are_merged_across_partitions(
    spark, as_if_large, configure, tmp_path, spread_minutes
):
    configure("spark.sql.shuffle.partitions", "23")
    rng = random.Random(spread_minutes)
    rows = [
        make_trip(
            key,
            user_id=rng.choice(["shared"] * 20 + ["a", "z"]),
            zone_start=rng.choice("AAAAB"),
            zone_end=rng.choice([*"AAAAAAB", None]),
            timestamp=START + timedelta(minutes=rng.randrange(spread_minutes)),
        )
        for key in range(800)
    ]
    data_dir = write_data_folder(tmp_path, {"trips": rows})
    assert_matches_sql(rider_journeys(spark, data_dir), RIDER_JOURNEYS_SQL, data_dir)


@pytest.mark.parametrize(
    ("length", "tick_seconds"), [(60, 20), (60, 0.001), (1, 10), (1440, 600)]
)
def test_busiest_windows_match_brute_force(spark, length, tick_seconds):
    rng = random.Random(length)
    num_ticks = int(8 * 3600 / tick_seconds)
    timestamps = [
        START + timedelta(seconds=tick_seconds) * rng.randrange(num_ticks)
        for _ in range(1200)
    ]
    expected = []
    for day in {ts.date() for ts in timestamps}:
        window_starts = [ts for ts in timestamps if ts.date() == day]
        windows = (
            (start, start + timedelta(minutes=length)) for start in window_starts
        )
        count, start = max(
            (sum(start <= ts < end for ts in timestamps), start)
            for start, end in windows
        )
        expected.append(("Paris", day.isoformat(), start, count, len(window_starts)))
    trips = create_df(spark, [make_trip(0, timestamp=ts) for ts in timestamps])
    assert_rows_equal(demand.find_busiest_windows(trips, length), expected)


def test_service_gap_must_exceed_six_wall_clock_hours(spark):
    times = [
        "2024-03-30 23:00",
        "2024-03-31 05:00",
        "2024-03-31 05:00",
        "2024-03-31 11:00:00.000001",
    ]
    gaps = demand.service_gaps(
        create_df(spark, [make_trip(0, timestamp=ts) for ts in times])
    )
    assert rows_of(gaps.drop("gap_hours")) == [
        ("Paris", to_datetime(times[2]), to_datetime(times[3]))
    ]


def test_demand_anomalies_flag_zero_trips_as_drop_and_spike_as_surge(spark):
    counts_by_city = {
        "Quiet": [20, 20, 0],
        "Feast": [20, 20, 60],
        "Steady": [20, 20, 29],
    }
    rows = [
        make_trip(0, city=city, timestamp=START + timedelta(weeks=week))
        for city, weekly_counts in counts_by_city.items()
        for week, count in enumerate(weekly_counts)
        for _ in range(count)
    ]
    verdicts = demand.detect_demand_anomalies(create_df(spark, rows)).select(
        "city", "trip_count", "verdict"
    )
    assert_rows_equal(
        verdicts,
        [("Quiet", 0, "drop"), ("Feast", 60, "surge"), ("Steady", 29, "normal")],
    )
