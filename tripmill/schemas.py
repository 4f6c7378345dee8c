"""Input table schemas and valid value ranges for trips."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by `columns` as nullable fields."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def with_types(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of `schema` with the data types of the named columns overridden."""
    return build_schema(
        **{field.name: types.get(field.name, field.dataType) for field in schema}
    )


TRIP_FIELDS = build_schema(
    trip_id=TEXT,
    user_id=TEXT,
    city=TEXT,
    zone_start=TEXT,
    zone_end=TEXT,
    distance_km=DOUBLE,
    price_eur=DOUBLE,
    timestamp=TIMESTAMP_NTZ,
)
CALENDAR = build_schema(hour=INT, day_of_week=TEXT, date=TEXT)
ENVELOPE = build_schema(message_id=LONG, received_at=TIMESTAMP_NTZ)

TRIP = build_schema(TRIP_FIELDS, CALENDAR)
KEYED_TRIP = build_schema(build_schema(_id=TEXT), TRIP)
FEED = build_schema(ENVELOPE, TRIP_FIELDS)

HOUR_COUNTS = build_schema(city=TEXT, date=TEXT, hour=INT, trip_count=LONG)
ZONE_COUNTS = build_schema(city=TEXT, zone=TEXT, trip_count=LONG)
COUNTER_LOG = build_schema(
    entry_id=LONG,
    logged_at=TIMESTAMP_NTZ,
    counter_name=TEXT,
    entry_kind=TEXT,
    city=TEXT,
    date=TEXT,
    hour=INT,
    zone=TEXT,
)
EXPORT_LINES = build_schema(line_id=LONG, file_name=TEXT, line_text=TEXT)
REQUESTS = build_schema(
    request_id=LONG,
    requested_at=TIMESTAMP_NTZ,
    endpoint=TEXT,
    city=TEXT,
    date=TEXT,
    row_limit=INT,
)
SERVICE_ZONES = build_schema(city=TEXT, zone=TEXT)

# Disable Parquet dictionary encoding for high-cardinality columns, where it doubles the write time.
_HIGH_CARDINALITY_COLUMNS = (
    "_id",
    "trip_id",
    "user_id",
    "message_id",
    "line_id",
    "timestamp",
    "received_at",
)
PARQUET_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false" for name in _HIGH_CARDINALITY_COLUMNS
}

# Inclusive bounds for a valid trip.
DISTANCE_RANGE_KM = (0.5, 50.0)
PRICE_RANGE_EUR = (1.0, 25.0)


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong data type."""


def require_columns(actual: StructType, expected: StructType) -> None:
    """Raise `SchemaError` listing every `expected` column that is missing from `actual` or has the wrong type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = [
        f"{field.name} must be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError("; ".join(errors))
