"""Deduplication and version selection for trips and feed messages.

Each task deduplicates its own partition before the shuffle, so a trip with millions of duplicates costs no more
to shuffle than any other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, first, max_by, struct, when

from tripmill.operators.grouping import count_by
from tripmill.operators.joins import Lookup
from tripmill.operators.ordering import first_per_group
from tripmill.operators.trips import filter_not_null
from tripmill.schemas import TRIP_FIELDS
from tripmill.workspace import pin, stage


def message_order() -> Column:
    """Return a sort key that orders messages by arrival in the queue."""
    return struct("received_at", "message_id")


def latest_copies(trips: DataFrame) -> DataFrame:
    """Return the most recently inserted row for each trip. Rows with a null trip_id are keyed by `_id`.

    If source message metadata is present, message order takes precedence and rows without a message rank last.
    """
    dedup_keys = ["trip_id", when(col("trip_id").isNull(), col("_id"))]
    message_sort_keys = (
        [message_order().desc()] if "message_id" in trips.columns else []
    )
    return first_per_group(trips, dedup_keys, [*message_sort_keys, desc("_id")])


def split_duplicates(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split trips into deduplicated rows (see `latest_copies`) and removed duplicates.

    Deduplicated rows get a `copies` count and a `conflicting` flag, set if trip fields differ between copies.
    Removed rows get `replaced_by`, the `_id` of the retained row. Duplicates are rare, so their trip IDs are
    found first and only those rows are sorted and compared. Redeliveries share an `_id`; one is retained and
    replaces the others, so every input row appears in exactly one output.
    """
    duplicate_counts = count_by(filter_not_null(trips, "trip_id"), "trip_id").filter(
        "trip_count > 1"
    )
    duplicate_lookup = Lookup(pin(duplicate_counts))
    flagged = duplicate_lookup.join(trips, ["trip_id"])
    if not duplicate_lookup.is_small:
        flagged = stage(flagged)
    unique = flagged.filter("trip_count IS NULL").selectExpr(
        *trips.columns, "1L AS copies", "false AS conflicting"
    )
    duplicates = pin(filter_not_null(flagged, "trip_count").select(trips.columns))
    latest = pin(_select_latest_versions(duplicates))
    replaced = Lookup(latest.selectExpr("trip_id", "_id AS replaced_by")).join(
        duplicates, ["trip_id"], "inner"
    )
    is_latest = col("_id").eqNullSafe(col("replaced_by"))
    retained = latest.withColumn("replaced_by", col("_id")).select(replaced.columns)
    return unique.unionByName(latest), replaced.filter(~is_latest).union(
        replaced.filter(is_latest).exceptAll(retained)
    )


def _select_latest_versions(duplicates: DataFrame) -> DataFrame:
    fields = struct(*TRIP_FIELDS.names)
    aggregated = duplicates.groupBy("trip_id").agg(
        max_by(struct(*duplicates.columns), "_id").alias("latest"),
        count("*").alias("copies"),
        (F.min(fields) != F.max(fields)).alias("conflicting"),
    )
    return aggregated.select("latest.*", "copies", "conflicting")


def distinct_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate by message_id and add a `deliveries` count. Redeliveries are identical, so any one can be kept."""
    content = struct(*feed.drop("message_id").columns)
    messages = feed.groupBy("message_id").agg(
        first(content).alias("content"), count("*").alias("deliveries")
    )
    return messages.select("message_id", "content.*", "deliveries")


def earliest_messages(feed: DataFrame) -> DataFrame:
    """Return the earliest message for each non-null trip_id."""
    return first_per_group(
        filter_not_null(feed, "trip_id"), ["trip_id"], [message_order()]
    )


def latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest message for each non-null trip_id."""
    return first_per_group(
        filter_not_null(feed, "trip_id"), ["trip_id"], [message_order().desc()]
    )
