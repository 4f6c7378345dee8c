"""Tests for writing, refreshing and serving published results."""

import json
from pathlib import Path

import pytest

from tests.compare import assert_rows_equal, rows_of
from tests.samples import (
    EXPECTED_ORDERED_RESULTS,
    create_feed_df,
    create_df,
    make_message,
    make_seven_trips,
    make_trip,
)
from tripmill.operators.aggregates import RESULT_SPECS, count_trips_by_zone
from tripmill.plans import publishing
from tripmill.plans.publishing import Question
from tripmill.sources.results import read_result, write_result


@pytest.fixture(scope="module")
def trips(spark):
    return create_df(spark, make_seven_trips())


def read_result_files(results_dir: str) -> dict[str, list[tuple]]:
    """Read every file in a results directory with the standard library JSON parser."""
    return {
        file.stem: [tuple(row.values()) for row in json.loads(file.read_text())]
        for file in Path(results_dir).iterdir()
    }


def test_publish_writes_exactly_five_sorted_json_arrays(spark, trips, target):
    publishing.publish_results(create_df(spark, [make_trip(1, city="Earlier")]), target)
    report = publishing.publish_results(trips, target)
    assert read_result_files(target) == EXPECTED_ORDERED_RESULTS
    assert report == {"trips": 7} | {
        name: len(rows) for name, rows in EXPECTED_ORDERED_RESULTS.items()
    }


def test_publish_writes_empty_arrays_for_empty_input(spark, target):
    assert publishing.publish_results(create_df(spark, []), target)["trips"] == 0
    assert read_result_files(target) == dict.fromkeys(RESULT_SPECS, [])


def test_publish_preserves_null_fields(spark, target):
    publishing.publish_results(
        create_df(spark, [make_trip(1, city=None, distance_km=None)]),
        target,
        ["avg_distance"],
    )
    records = json.loads(Path(target, "avg_distance.json").read_text())
    assert records == [{"city": None, "avg_distance": None, "trip_count": 1}]


@pytest.mark.parametrize("as_array", [True, False])
def test_write_result_preserves_sort_order_across_partitions(
    spark, as_if_large, target, as_array
):
    zones = [f'zone "{i:03}"\n' for i in range(300)]
    write_result(
        count_trips_by_zone(
            create_df(spark, [make_trip(0, zone_start=zone) for zone in zones])
        ),
        target,
        "top_zones",
        as_array,
    )
    assert rows_of(read_result(spark, target, "top_zones")) == [
        (zone, 1) for zone in zones
    ]


@pytest.mark.parametrize(
    ("content", "city", "expected"),
    [
        (' \n[\n  {"hour": 5,\n   "trip_count": 9}\n]', None, (5, 9, "stored")),
        (
            '{"hour": 7, "trip_count": 1}\n{"hour": 5, "trip_count": 9}\n',
            "",
            (5, 9, "stored"),
        ),
        ('[{"hour": 5, "trip_count": 9}]', "Paris", (8, 2, "live")),
        ("[]", None, (0, 1, "live")),
        ("", None, (0, 1, "live")),
        (None, None, (0, 1, "live")),
    ],
)
def test_request_uses_published_result_or_falls_back_to_live_query(
    trips, tmp_path, content, city, expected
):
    if content is not None:
        (tmp_path / "rush_hours.json").write_text(content)
    assert rows_of(
        publishing.answer(Question("rush_hours", city, limit=1), trips, str(tmp_path))
    ) == [expected]


# Synthetic malformed result files.
@pytest.mark.parametrize(
    "content",
    [
        '[{"hour": 5, "trip_count": 9}, {"hour": 6, "trip_',
        '[{"hour": 5, "trip_count": 9}',
        '[{"hour": 5, "trip_count": 9}] [',
        '[{"hour": 5, "trip_count": 9}]}',
        '[{"hour": 5, "trip_count": 9}], []',
        '[{"hour": "five", "trip_count": 9}]',
        '[{"hour": 5}]',
        "[null]",
        "[",
        "[]]",
        '{"hour": 5, "trip_count": 9}\n{"hour": 6, "tr',
        '{"hour": 5, "trip_count": 9},{"hour": 6, "tri',
        '{"hour": 5, "trip_count": 9},{"hour": 6, "trip_count": 1}',
        '{"hour": 5, "trip_count": 9}{"hour": 6, "trip_count": 1}',
        '{"hour": 5, "trip_count": 9} junk',
        '[{"date": "a", "trip_count": 1}, {"date": "b", "trip_count": 2}]',
        '{"trip_count": 1}',
        '{"error": "timeout"}',
        "not json",
    ],
)
def test_malformed_result_file_raises(trips, tmp_path, content):
    (tmp_path / "rush_hours.json").write_text(content)
    with pytest.raises(Exception, match="(?i)malformed"):
        publishing.answer(Question("rush_hours"), trips, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "arguments", [{"result": "monthly"}, {"result": "top_zones", "limit": -1}]
)
def test_invalid_request_raises(arguments):
    with pytest.raises(ValueError):
        Question(**arguments)


def test_multiple_requests_return_one_dataframe(trips, target):
    publishing.publish_results(trips, target, ["top_zones"])
    requests = {
        "zones": Question("top_zones", limit=1),
        "week": Question("by_day_of_week", "Bordeaux"),
    }
    expected = [
        ("zones", None, "Zone A", "stored", 3),
        ("week", "Bordeaux", "Monday", "live", 1),
    ]
    assert_rows_equal(
        publishing.answer_result_requests(requests, trips, target), expected
    )


def test_incremental_refresh_matches_full_run_after_failures_and_retries(
    spark, tmp_path, stopped_at_commit
):
    rows = make_seven_trips()
    state_dir = str(tmp_path / "state")
    results_dir = str(tmp_path / "results")
    publishing.refresh_results(
        create_df(spark, rows[:1]), "first", state_dir, results_dir
    )
    initial_results = read_result_files(results_dir)
    for after_commit in (False, True):
        with stopped_at_commit(after=after_commit):
            publishing.refresh_results(
                create_df(spark, rows[1:]), "second", state_dir, results_dir
            )
        assert read_result_files(results_dir) == initial_results
    publishing.refresh_results(
        create_df(spark, rows[1:]), "second", state_dir, results_dir
    )
    assert read_result_files(results_dir) == EXPECTED_ORDERED_RESULTS


def test_audit_detects_added_changed_and_removed_groups_without_writing(
    spark, trips, target
):
    publishing.publish_results(trips, target)
    live_rows = [
        *make_seven_trips()[:6],
        make_trip(8, city=None, timestamp="2024-03-04 10:00"),
    ]
    live_rows[4]["distance_km"] = 49.0
    assert_rows_equal(
        publishing.audit_results(create_df(spark, live_rows), target),
        [
            ("avg_distance", None, "missing", None, 1, None, 2.0),
            ("avg_distance", "Lyon", "changed", 2, 2, 40.0, 39.5),
            ("avg_distance", "Bordeaux", "changed", 1, 0, 0.5, None),
        ],
    )
    assert read_result_files(target) == EXPECTED_ORDERED_RESULTS


def test_incomplete_load_publishes_no_results(spark, target, stopped_at_commit):
    with stopped_at_commit(1):
        publishing.load_to_dashboard(
            create_feed_df(spark, [make_message(1)]), target, "monday"
        )
    assert not Path(target, "results").exists()


def test_dashboard_pipeline_resumes_after_last_completed_stage(
    spark, target, stopped_at_commit
):
    first_feed_df = create_feed_df(spark, [make_message(1)])
    second_feed_df = create_feed_df(spark, [make_message(1, city="Lyon")] * 2)
    with stopped_at_commit(2, after=True):
        publishing.load_to_dashboard(first_feed_df, target, "monday")
    published_at = Path(target, "results", "daily.json").stat().st_mtime_ns

    resumed_df = publishing.load_to_dashboard(second_feed_df, target, "monday")
    assert rows_of(resumed_df) == [(1, 1, 2.0, 8, "Paris", "A", "Paris", "2024-07-01")]
    assert Path(target, "results", "daily.json").stat().st_mtime_ns == published_at
    new_run_df = publishing.load_to_dashboard(second_feed_df, target, "tuesday")
    assert rows_of(new_run_df) == [(2, 1, 2.0, 8, "Lyon", "A", "Lyon", "2024-07-01")]


@pytest.mark.parametrize(
    "content",
    ['[{"hour": null, "trip_count": 2}]', '\n{"hour": null, "trip_count": 2}\r\n \n'],
)
def test_read_result_accepts_explicit_null_key(spark, tmp_path, content):
    (tmp_path / "rush_hours.json").write_text(content)
    assert rows_of(read_result(spark, str(tmp_path), "rush_hours")) == [(None, 2)]


def test_backlog_refresh_adds_only_new_messages(spark, tmp_path):
    state_dir = str(tmp_path / "state")
    results_dir = str(tmp_path / "results")
    backlog = [make_message(day, f"2024-07-0{day}") for day in range(1, 5)]
    for backlog_size in (3, 4):
        publishing.refresh_from_backlog(
            create_feed_df(spark, backlog[:backlog_size]),
            state_dir,
            results_dir,
            increments=2,
        )
    assert rows_of(read_result(spark, results_dir, "daily")) == [("2024-07-01", 4)]


def test_write_result_raises_when_size_limit_is_exceeded(trips, target, monkeypatch):
    monkeypatch.setattr("tripmill.sources.results.MAX_RESULT_BYTES", 50)
    with pytest.raises(ValueError, match="too many for one file"):
        write_result(count_trips_by_zone(trips), target, "top_zones")
    assert not any(Path(target).iterdir())
