"""Load the feed into external document and counter databases for downstream applications."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, regexp_replace
from pyspark.sql.types import TimestampType

from tripmill.functions.wallclock import to_utc_ntz
from tripmill.operators.counters import city_hour_counts, city_zone_counts
from tripmill.operators.trips import with_calendar
from tripmill.plans.checks import require_equal_totals
from tripmill.schemas import KEYED_TRIP, TEXT, TIMESTAMP_NTZ, with_types
from tripmill.sources.external import ExternalTable
from tripmill.sources.store import hex_key
from tripmill.workspace import run_concurrently, stage

log = logging.getLogger(__name__)

# Document databases only support millisecond-precision instants, so wall-clock times are stored as sortable strings.
DOCUMENT_SCHEMA = with_types(KEYED_TRIP, timestamp=TEXT)

# Primary keys cannot be null or empty, so counter keys use these sentinel values instead. Real values that
# start with "(" are escaped with a second "(" to avoid colliding with a sentinel.
UNKNOWN_TEXT = "(unknown)"
EMPTY_TEXT = "(empty)"
UNKNOWN_HOUR = -1


def load_external(
    feed: DataFrame,
    documents: ExternalTable,
    hour_counters: ExternalTable,
    zone_counters: ExternalTable,
) -> DataFrame:
    """Overwrite the external trips and counters from the feed, and return the trips read back from the database.

    Partial writes from failed tasks are not rolled back. To make retried upserts idempotent, all document keys
    are assigned before the first write, and counters are written as totals rather than increments.
    """
    spark = feed.sparkSession
    document_id = hex_key(monotonically_increasing_id())
    trips = stage(
        with_calendar(feed).withColumn("_id", document_id).select(KEYED_TRIP.names)
    )
    run_concurrently(
        spark,
        lambda: documents.write(
            trips.withColumn("timestamp", col("timestamp").cast(TEXT))
        ),
        lambda: hour_counters.write(_encode_counter_keys(city_hour_counts(trips))),
        lambda: zone_counters.write(_encode_counter_keys(city_zone_counts(trips))),
    )
    is_indexed = documents.index_trips()
    stored = read_external_trips(spark, documents)
    count = stored.count()
    require_equal_totals(feed=trips.count(), documents=count)
    log.info(
        "loaded %d trips through '%s', %s indexes",
        count,
        documents.format,
        "with" if is_indexed else "without",
    )
    return stored


def read_external_trips(
    spark: SparkSession, documents: ExternalTable, native_times: bool = False
) -> DataFrame:
    """Read trips from a document database, parsing the departure time strings written by `load_external`.

    Set `native_times` if another loader stored the wall-clock times as UTC instants.
    """
    if native_times:
        trips = documents.read(spark, with_types(KEYED_TRIP, timestamp=TimestampType()))
        return trips.withColumn("timestamp", to_utc_ntz("timestamp"))
    return documents.read(spark, DOCUMENT_SCHEMA).withColumn(
        "timestamp", col("timestamp").cast(TIMESTAMP_NTZ)
    )


def _encode_counter_keys(counts: DataFrame) -> DataFrame:
    string_columns = (field.name for field in counts.schema if field.dataType == TEXT)
    escaped = counts.withColumns(
        {name: regexp_replace(name, r"\A\(", "((") for name in string_columns}
    )
    return escaped.replace("", EMPTY_TEXT).fillna(UNKNOWN_TEXT).fillna(UNKNOWN_HOUR)
