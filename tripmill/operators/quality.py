"""Trip data quality checks: malformed lines, rule violations, city name variants and calendar mismatches."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    inline,
    lit,
    schema_of_variant,
    struct,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from tripmill.functions.amounts import valid_distance, valid_price
from tripmill.functions.picks import total
from tripmill.functions.text import (
    UUID_PATTERN,
    matches,
    wrap_json_with_checksum,
    normalize_text_key,
    parse_strict_date,
    parse_strict_timestamp,
)
from tripmill.functions.wallclock import WEEKDAYS, calendar_columns, seconds_between
from tripmill.operators.grouping import count_by, union_all
from tripmill.operators.joins import Lookup
from tripmill.schemas import (
    DISTANCE_RANGE_KM,
    DOUBLE,
    INT,
    PRICE_RANGE_EUR,
    TEXT,
    TRIP,
    TRIP_FIELDS,
    TIMESTAMP_NTZ,
    with_types,
)

MAX_TRIP_AGE_DAYS = 365

_TRIP_JSON_SCHEMA = with_types(TRIP_FIELDS, timestamp=TEXT)

# Profiling unpivots all columns into one table, with one value column per type group.
_PROFILE_TYPE_GROUPS = {
    "text": (TEXT,),
    "number": (DOUBLE, INT),
    "moment": (TIMESTAMP_NTZ,),
}


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Parse the JSON in `line_text`, adding a `status` and, where it is 'ok', the eight trip fields.

    The other statuses are 'blank', 'malformed' (not exactly one JSON object) and 'bad_value' (a trip field
    with the wrong type or format). Nothing is coerced: a quoted number or a numeric ID is a bad value.
    """
    text = col("line_text")
    json_fields = col("_members")
    parsed_lines = (
        lines.withColumn("_json", try_parse_json(wrap_json_with_checksum(text)))
        .withColumn(
            "_members",
            try_variant_get("_json", "$[0]", _TRIP_JSON_SCHEMA.simpleString()),
        )
        .withColumn("_departure", parse_strict_timestamp(json_fields["timestamp"]))
    )
    checksum_matches = try_variant_get("_json", "$[1][0].seal", "bigint").eqNullSafe(
        xxhash64(text)
    )
    bad_timestamp = json_fields["timestamp"].isNotNull() & col("_departure").isNull()
    status = (
        when(text.isNull() | matches(text, r"[ \t\r\n]*"), "blank")
        .when(~(checksum_matches & text.rlike(r"\A[ \t\r\n]*\{")), "malformed")
        .when(
            reduce(or_, map(_has_type_mismatch, _TRIP_JSON_SCHEMA), bad_timestamp),
            "bad_value",
        )
        .otherwise("ok")
    )
    values = {name: json_fields[name] for name in TRIP_FIELDS.names} | {
        "timestamp": col("_departure")
    }
    trip_columns = (
        when(col("status") == "ok", value).alias(name) for name, value in values.items()
    )
    return parsed_lines.withColumn("status", status).select(
        *lines.columns, "status", *trip_columns
    )


def _has_type_mismatch(field: StructField) -> Column:
    """Check whether a JSON field is neither null nor the expected number or string; null if it is absent."""
    actual_type = schema_of_variant(
        try_variant_get("_json", f"$[0].{field.name}", "variant")
    )
    allowed_types = (
        ("BIGINT", "DOUBLE", "DECIMAL") if field.dataType == DOUBLE else ("STRING",)
    )
    return ~substring_index(actual_type, "(", 1).isin("VOID", *allowed_types)


def feed_validation_rules() -> dict[str, Column]:
    """Return the conditions a message must satisfy, keyed by rejection reason. A null result is a failure."""
    age_seconds = seconds_between(col("timestamp"), col("received_at"))
    return {
        "missing_trip_id": col("trip_id") != "",
        "missing_user_id": col("user_id") != "",
        "unknown_city": col("city_served"),
        "unknown_zone_start": col("zone_start_served"),
        "unknown_zone_end": col("zone_end_served"),
        "bad_distance": valid_distance().isNotNull(),
        "bad_price": valid_price().isNotNull(),
        "bad_timestamp": age_seconds.between(0, MAX_TRIP_AGE_DAYS * 86_400),
    }


def validate_messages(messages: DataFrame, service_zones: DataFrame) -> DataFrame:
    """Add an `accepted` flag and comma-separated rejection `reasons` to each message."""
    service_lookup = Lookup(service_zones)
    flagged_messages = service_lookup.select(
        "city", lit(True).alias("city_served")
    ).join(messages, ["city"])
    for zone_column in ("zone_start", "zone_end"):
        zone_lookup = service_lookup.select(
            "city",
            col("zone").alias(zone_column),
            lit(True).alias(f"{zone_column}_served"),
        )
        flagged_messages = zone_lookup.join(flagged_messages, ["city", zone_column])
    failures = (
        when(condition, None).otherwise(reason)
        for reason, condition in feed_validation_rules().items()
    )
    reasons = concat_ws(",", *failures)
    return flagged_messages.select(
        *messages.columns, (reasons == "").alias("accepted"), reasons.alias("reasons")
    )


def mismatched_calendar_columns() -> Column:
    """Return the comma-separated names of calendar columns that do not match the timestamp, or '' if none."""
    has_timestamp = col("timestamp").isNotNull()
    mismatches = (
        when(has_timestamp & ~expected.eqNullSafe(col(name)), name)
        for name, expected in calendar_columns().items()
    )
    return concat_ws(",", *mismatches)


def repair_calendar(trips: DataFrame) -> DataFrame:
    """Recompute the calendar columns. Trips with a null timestamp keep their existing values."""
    return trips.withColumns(
        {
            name: coalesce(expected, name)
            for name, expected in calendar_columns().items()
        }
    )


def find_calendar_mismatches(trips: DataFrame) -> DataFrame:
    """Return the trips that `repair_calendar` changes, with corrected values, `stored_date` and `wrong_columns`."""
    flagged_trips = trips.withColumns(
        {"stored_date": col("date"), "wrong_columns": mismatched_calendar_columns()}
    )
    repaired_trips = repair_calendar(flagged_trips.filter(col("wrong_columns") != ""))
    return repaired_trips.select(
        "_id", "hour", "day_of_week", "date", "stored_date", "wrong_columns"
    )


def build_city_name_mapping(trips: DataFrame, service_zones: DataFrame) -> DataFrame:
    """Map city names to served cities, with status 'listed' (exact match), 'respelled' (normalized) or 'unknown'."""
    served_cities = (
        service_zones.select("city").distinct().withColumn("served", col("city"))
    )
    city_names = (
        union_all(count_by(trips, "city"), served_cities)
        .groupBy("city")
        .agg(F.sum("trip_count").alias("trip_count"), F.max("served").alias("served"))
        .withColumn("spelling", normalize_text_key("city"))
    )
    standard_city = coalesce(
        "served", F.min("served").over(Window.partitionBy("spelling"))
    )
    is_known = col("standard_city").isNotNull()
    status = (
        when(col("served").isNotNull(), "listed")
        .when(is_known, "respelled")
        .otherwise("unknown")
    )
    standard_count = F.sum("trip_count").over(
        Window.partitionBy("spelling", "standard_city")
    )
    return (
        city_names.withColumn("standard_city", standard_city)
        .filter(col("trip_count").isNotNull())
        .select(
            "city",
            status.alias("status"),
            "standard_city",
            "trip_count",
            when(is_known, standard_count).alias("standard_count"),
        )
    )


def normalize_city_names(trips: DataFrame, city_mapping: DataFrame) -> DataFrame:
    """Replace the city names that `build_city_name_mapping` marked 'respelled', leaving all others unchanged."""
    corrections = city_mapping.filter(col("status") == "respelled").select(
        "city", "standard_city"
    )
    joined = Lookup(corrections).join(trips, ["city"])
    return joined.withColumn("city", coalesce("standard_city", "city")).select(
        trips.columns
    )


def profile_columns(trips: DataFrame, service_zones: DataFrame) -> DataFrame:
    """Count rows, nulls, distinct values and out-of-domain values for each trip column in a single scan.

    Values are counted first, so each domain is checked once per distinct value and not once per trip.
    """
    column_structs = array(*(_profile_struct(name) for name in TRIP.names))
    value_counts = count_by(
        trips.select(inline(column_structs)), "column_name", *_PROFILE_TYPE_GROUPS
    )
    locations = service_zones.selectExpr(
        "city", "zone AS zone_start", "zone AS zone_end"
    )
    served_values = locations.unpivot(
        [], locations.columns, "column_name", "text"
    ).distinct()
    flagged_values = Lookup(served_values.withColumn("served", lit(True))).join(
        value_counts, ["column_name", "text"]
    )

    is_present = reduce(
        or_, (col(type_group).isNotNull() for type_group in _PROFILE_TYPE_GROUPS)
    )
    checks = (
        when(col("column_name") == name, check)
        for name, check in _domain_checks().items()
    )
    is_invalid = is_present & ~coalesce(*checks, lit(False))
    # Report every column even when the input is empty.
    all_columns = trips.sparkSession.range(1).select(
        explode(lit(TRIP.names)).alias("column_name")
    )
    return (
        union_all(flagged_values, all_columns)
        .groupBy("column_name")
        .agg(
            total("trip_count").alias("row_count"),
            total(when(~is_present, col("trip_count"))).alias("null_count"),
            count_if(is_present).alias("distinct_count"),
            total(when(is_invalid, col("trip_count"))).alias("invalid_count"),
        )
    )


def _profile_struct(name: str) -> Column:
    value_columns = (
        (col(name) if TRIP[name].dataType in types else lit(None))
        .cast(types[0])
        .alias(type_group)
        for type_group, types in _PROFILE_TYPE_GROUPS.items()
    )
    return struct(lit(name).alias("column_name"), *value_columns)


def _domain_checks() -> dict[str, Column]:
    text = col("text")
    number = col("number")
    is_served = col("served")
    return {
        "trip_id": matches(text, UUID_PATTERN),
        "user_id": matches(text, UUID_PATTERN),
        "city": is_served,
        "zone_start": is_served,
        "zone_end": is_served,
        "distance_km": number.between(*DISTANCE_RANGE_KM),
        "price_eur": number.between(*PRICE_RANGE_EUR),
        "timestamp": lit(True),
        "hour": number.between(0, 23),
        "day_of_week": text.isin(*WEEKDAYS),
        "date": parse_strict_date(text).isNotNull(),
    }
