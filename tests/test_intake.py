"""Tests for JSON Lines ingestion and feed validation."""

import pytest
from pyspark.sql.functions import count_distinct, lit

from tests.compare import assert_rows_equal, rows_of
from tests.samples import NAN, to_datetime, create_feed_df, create_df, make_message
from tripmill.operators.quality import feed_validation_rules, parse_trip_lines
from tripmill.plans import intake
from tripmill.schemas import EXPORT_LINES, FEED, SERVICE_ZONES, TRIP_FIELDS, SchemaError
from tripmill.sources.store import read_store
from tripmill.sources.tables import read_parquet

# Synthetic valid and deliberately corrupted lines, keyed by expected parse status.
LINES = {
    "blank": [None, "", " \t\r\n"],
    "malformed": [
        "\u00a0",
        "\f",
        "null",
        "[]",
        '[{"city": "a"}]',
        '"text"',
        "12",
        '{"city": "a"',
        '{"city": "a",}',
        '{"city": "a"} x',
        '{"city": "a"}}',
        '{"city": "a"},',
        '{"city": "a"}{"city": "b"}',
        '{"city": "a"}, "more": 1',
        '{"city": "a"}, "more": {}',
        '{"city": "a"}, "seal": 1}',
        "{'city': 'a'}",
        '{city: "a"}',
        '{"city": "line\nbreak"}',
        '{"city": "\\x"}',
        '{"price_eur": NaN}',
        '{"price_eur": 01}',
        '{"price_eur": 2,5}',
        '{"price_eur": .5}',
        '{"price_eur": 1} // note',
        '\ufeff{"city": "a"}',
    ],
    "bad_value": [
        '{"trip_id": 7}',
        '{"user_id": true}',
        '{"city": ["a"]}',
        '{"zone_start": {}}',
        '{"zone_end": 1.5}',
        '{"distance_km": "2.5"}',
        '{"distance_km": "NaN"}',
        '{"distance_km": ""}',
        '{"price_eur": false}',
        '{"timestamp": 1700000000}',
        '{"timestamp": "2023-02-29T10:00:00"}',
        '{"timestamp": "05/01/2024 18:29"}',
        '{"timestamp": "2024-01-05T18:29:49+01:00"}',
    ],
    "ok": [
        "{}",
        ' \t{"city": null, "timestamp": null}\r',
        '{"City": 5, "device": {"city": 5, "list": [1, {"price_eur": "x"}]}}',
        '{"distance_km": -1e2, "price_eur": 123456789012345678901234567890123456789012}',
        '{"city": "}, \\"more\\": {"}',
    ],
}


def create_lines_df(spark, lines: list[str | None]):
    rows = [
        {"line_id": line_id, "file_name": "a.jsonl", "line_text": line}
        for line_id, line in enumerate(lines)
    ]
    return create_df(spark, rows, EXPORT_LINES)


@pytest.mark.parametrize("status", LINES)
def test_parse_assigns_expected_status(spark, status):
    parsed_df = parse_trip_lines(create_lines_df(spark, LINES[status]))
    assert dict(rows_of(parsed_df.select("line_text", "status"))) == dict.fromkeys(
        LINES[status], status
    )


def test_parse_decodes_values_without_normalizing(spark):
    line = (
        '{"timestamp": "2024-03-31T02:30:00.000001", "price_eur": 4, "\\u0063ity": " \\u00c9lan\\n", '
        '"zone_start": "", "zone_end": "\\ud83d\\ude00", "distance_km": 0.30000000000000004, "trip_id": "null"}'
    )
    parsed_df = parse_trip_lines(
        create_lines_df(spark, [line, '{"city": "a", "trip_id": 1}'])
    ).select(TRIP_FIELDS.names)
    expected_row = (
        "null",
        None,
        " Élan\n",
        "",
        "😀",
        0.1 + 0.2,
        4.0,
        to_datetime("2024-03-31 02:30:00.000001"),
    )
    assert rows_of(parsed_df) == [expected_row, (None,) * 8]


def test_parse_ignores_nested_and_case_mismatched_keys(spark):
    line = '{"city": "top", "CITY": "other case", "Trip_Id": "t", "device": {"user_id": "nested"}}'
    parsed_df = parse_trip_lines(create_lines_df(spark, [line]))
    assert rows_of(parsed_df.select("status", "trip_id", "user_id", "city")) == [
        ("ok", None, None, "top")
    ]


def test_import_stores_valid_lines_and_quarantines_invalid_lines(spark, target):
    valid_line = '{"trip_id": "t", "timestamp": "2024-03-31T02:30:00"}'
    report_df = intake.import_lines(
        create_lines_df(spark, [valid_line, "{", None, valid_line]), target
    ).report
    stored_df = read_store(spark, f"{target}/store").select(
        "trip_id", "hour", "day_of_week", "date"
    )
    assert rows_of(stored_df) == [("t", 2, "Sunday", "2024-03-31")] * 2
    expected_quarantine = [
        (1, "a.jsonl", "{", "malformed"),
        (2, "a.jsonl", None, "blank"),
    ]
    assert_rows_equal(spark.read.parquet(f"{target}/quarantine"), expected_quarantine)
    assert_rows_equal(
        report_df,
        [("a.jsonl", "ok", 2), ("a.jsonl", "malformed", 1), ("a.jsonl", "blank", 1)],
    )


def test_import_assigns_unique_surrogate_keys(spark, target):
    intake.import_lines(create_lines_df(spark, ["{}"] * 3), target)
    assert (
        read_store(spark, f"{target}/store").agg(count_distinct("_id")).first()[0] == 3
    )


def test_validation_deduplicates_messages_and_counts_failures_per_rule(spark, target):
    zones_df = create_df(
        spark, [{"city": "Paris", "zone": zone} for zone in "AB"], SERVICE_ZONES
    )
    valid = make_message(1)
    invalid = make_message(2, city="paris", price_eur=NAN, distance_km=-0.0)
    report_df = intake.validate_feed(
        create_feed_df(spark, [valid, valid, invalid, invalid]), zones_df, target
    ).report

    reasons = [
        "unknown_city",
        "unknown_zone_start",
        "unknown_zone_end",
        "bad_distance",
        "bad_price",
    ]
    quarantine_df = spark.read.parquet(f"{target}/quarantine")
    expected_accepted_df = create_feed_df(spark, [valid]).withColumn(
        "deliveries", lit(2)
    )
    assert_rows_equal(spark.read.parquet(f"{target}/accepted"), expected_accepted_df)
    assert repr(rows_of(quarantine_df.select(FEED.names))) == repr(
        rows_of(create_feed_df(spark, [invalid]))
    )
    assert rows_of(quarantine_df.select("deliveries", "reasons")) == [
        (2, ",".join(reasons))
    ]
    assert dict(rows_of(report_df)) == {
        rule: int(rule in reasons) for rule in feed_validation_rules()
    }


def test_feed_schema_mismatch_raises_before_writing(spark, tmp_path):
    feed_df = (
        create_feed_df(spark, [make_message(1)])
        .drop("city")
        .withColumn("price_eur", lit("3"))
    )
    expected_error = (
        "city must be string but is missing; price_eur must be double but is string"
    )
    with pytest.raises(SchemaError, match=expected_error):
        intake.validate_feed(
            feed_df, create_df(spark, [], SERVICE_ZONES), str(tmp_path)
        )
    assert not list(tmp_path.iterdir())

    feed_df.write.parquet(str(tmp_path / "feed"))
    with pytest.raises(SchemaError, match=expected_error):
        read_parquet(spark, str(tmp_path / "feed"), FEED, verify=True)


def test_import_accepts_valid_lines_with_oversized_unknown_fields(spark, target):
    # Synthetic oversized and truncated lines.
    extra_fields = [
        '"deep": ' + "[" * 1200 + "]" * 1200,
        '"long": ' + "7" * 1200,
        f'"{"n" * 60_000}": 1',
    ]
    lines = [f'{{"city": "a", "price_eur": 2, {field}}}' for field in extra_fields]
    lines += [
        lines[1][:-1],
        lines[1].replace('"a"', "{}"),
        lines[1].replace("2", "NaN"),
    ]
    parsed_df = intake.import_lines(
        create_lines_df(spark, lines), target
    ).verdicts.orderBy("line_id")
    rejected_rows = [
        (status, None, None) for status in ("malformed", "bad_value", "malformed")
    ]
    assert (
        rows_of(parsed_df.select("status", "city", "price_eur"))
        == [("ok", "a", 2.0)] * 3 + rejected_rows
    )
    assert_rows_equal(
        spark.read.parquet(f"{target}/quarantine").select("line_text"),
        [(line,) for line in lines[3:]],
    )


def test_field_report_discovers_nested_fields_and_checks_trip_schema(spark, target):
    lines = [
        '{"city": 1, "city": "a", "price_eur": "2", "a/b": {"~": {"": null}, "list": [{"hidden": 1}]}}',
        ' {"\\u0063ity": "b", "price_eur": null, "City": true} ',
        "{}",
        *LINES["blank"],
        *LINES["malformed"],
    ]
    report_df = intake.write_field_report(create_lines_df(spark, lines), target)
    expected = [
        ("/city", "string", 2, 0, "expected"),
        ("/price_eur", "string", 1, 0, "wrong_type"),
        ("/price_eur", "null", 1, 1, "expected"),
        ("/City", "boolean", 1, 1, "unknown"),
        ("/a~1b", "object", 1, 0, "unknown"),
        ("/a~1b/~0", "object", 1, 0, "unknown"),
        ("/a~1b/~0/", "null", 1, 0, "unknown"),
        ("/a~1b/list", "array", 1, 0, "unknown"),
    ]
    assert_rows_equal(
        report_df, [("a.jsonl", *row[:-1], 3, row[-1]) for row in expected]
    )
