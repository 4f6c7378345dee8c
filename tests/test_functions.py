"""Test column expressions against Python's datetime and exact Fraction arithmetic."""

from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.compare import rows_of
from tests.samples import INFINITY, NAN, to_datetime, create_df, make_trip
from tripmill.functions import text, wallclock
from tripmill.operators.aggregates import compute_city_stats
from tripmill.operators.trips import with_calendar
from tripmill.schemas import CALENDAR

# Includes local times that are nonexistent or ambiguous in Paris, New York, Lord Howe Island or Samoa.
TIMESTAMPS = [
    "2024-03-31 02:30",
    "2024-03-10 02:30",
    "2023-10-29 02:30",
    "2023-10-01 02:15",
    "2011-12-30 12:00",
    "2024-02-29 23:59:59.999999",
    "1969-12-31 23:59:59.5",
    "1970-01-01 00:00",
    "1500-03-01 05:00",
]


@pytest.mark.parametrize(
    "zone",
    ["UTC", "Europe/Paris", "America/New_York", "Australia/Lord_Howe", "Pacific/Apia"],
)
def test_wall_clock_arithmetic_ignores_session_time_zone(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    rows = [
        make_trip(key, timestamp=timestamp) for key, timestamp in enumerate(TIMESTAMPS)
    ]
    actual_df = with_calendar(create_df(spark, rows).drop(*CALENDAR.names)).select(
        *CALENDAR.names,
        wallclock.epoch_minute(),
        wallclock.seconds_between(
            wallclock.timestamp_ntz_literal("1970-01-01"), col("timestamp")
        )
        * 1_000_000,
    )
    epoch_offsets = [row["timestamp"] - datetime(1970, 1, 1) for row in rows]
    assert rows_of(actual_df) == [
        (
            row["hour"],
            row["day_of_week"],
            row["date"],
            offset // timedelta(minutes=1),
            offset // timedelta.resolution,
        )
        for row, offset in zip(rows, epoch_offsets, strict=True)
    ]


def test_calendar_columns_are_null_when_timestamp_is_null(spark):
    null_timestamp_df = create_df(
        spark, [make_trip(1, timestamp=None, hour=3, date="2024-01-01")]
    )
    assert rows_of(with_calendar(null_timestamp_df).select(CALENDAR.names)) == [
        (None, None, None)
    ]


def test_strict_parsing_accepts_only_valid_timestamps_in_exact_format(spark):
    valid = {
        "2024-02-29T23:59:59": to_datetime("2024-02-29 23:59:59"),
        "2024-03-31T02:30:00.5": to_datetime("2024-03-31 02:30:00.5"),
    }
    invalid = [
        "2023-02-29T00:00:00",
        "2024-01-01T24:00:00",
        "2024-01-01T00:00:60",
        "2024-01-01 00:00:00",
    ]
    invalid += [
        "2024-01-01T00:00:00Z",
        "2024-01-01T00:00:00.",
        "2024-01-01T00:00:00.1234567",
        "2024-01-01T00:00:00\n",
    ]
    invalid += ["0000-01-01T00:00:00", "2024-1-01T00:00:00", "2024-01-01"]
    input_df = create_df(
        spark, [make_trip(1, city=value) for value in [*valid, *invalid]]
    )
    assert dict(
        rows_of(input_df.select("city", text.parse_strict_timestamp(col("city"))))
    ) == valid | dict.fromkeys(invalid)


def compute_spark_means(
    spark, groups: list[list[float | None]], half_even: bool
) -> list[float | None]:
    rows = [
        make_trip(0, city=f"{city:03}", distance_km=km)
        for city, group in enumerate(groups)
        for km in group
    ]
    return [
        mean
        for _, mean, _ in sorted(
            rows_of(compute_city_stats(create_df(spark, rows), half_even))
        )
    ]


def expected_exact_mean(values: list[float], half_even: bool) -> float:
    scaled_mean = sum(Fraction(repr(value)) for value in values) / len(values) * 100
    rounded_half_up = int(abs(scaled_mean) + Fraction(1, 2)) * (
        1 if scaled_mean >= 0 else -1
    )
    return (round(scaled_mean) if half_even else rounded_half_up) / 100


def test_mean_applies_selected_rounding_mode_to_ties(spark):
    groups = [
        [10.0, 10.25],
        [10.02, 10.25],
        [-10.0, -10.25],
        [1.005],
        [0.005],
        [-0.005],
        [10.125, 10.125 + 2e-15],
    ]
    assert compute_spark_means(spark, groups, half_even=False) == [
        10.13,
        10.14,
        -10.13,
        1.01,
        0.01,
        -0.01,
        10.13,
    ]
    assert compute_spark_means(spark, groups, half_even=True) == [
        10.12,
        10.14,
        -10.12,
        1.0,
        0.0,
        0.0,
        10.13,
    ]


def test_mean_ignores_non_finite_values_and_handles_extremes(spark):
    groups = [
        [NAN, INFINITY, -INFINITY, None],
        [NAN, 3.0],
        [1e300, -1e300, 10.0],
        [5e-324, 1.0],
        [1.7e308] * 2,
    ]
    assert compute_spark_means(spark, groups, half_even=False) == [
        None,
        3.0,
        3.33,
        0.5,
        1.7e308,
    ]


AMOUNTS = st.builds(
    lambda unscaled, scale: unscaled / 10**scale,
    st.integers(-(10**14), 10**14),
    st.integers(0, 18),
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(AMOUNTS, min_size=1, max_size=4), min_size=60, max_size=60),
    st.booleans(),
)
def test_mean_is_exact_for_arbitrary_decimals(spark, groups, half_even):
    assert compute_spark_means(spark, groups, half_even) == [
        expected_exact_mean(group, half_even) for group in groups
    ]
