"""Running counts that deduplicate resent trips and move corrected trips to their new grouping key.

A streaming aggregation keyed by trip_id stores the versions received and the micro-batch each arrived in. Each
micro-batch therefore reads only the state of its own trips, regardless of history size. State is kept on disk in
RocksDB unless the session configures another state store provider.
"""

import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    current_timestamp,
    expr,
    from_json,
    lpad,
    struct,
    to_json,
)
from pyspark.sql.streaming import StreamingQuery

from tripmill.operators.aggregates import with_zone
from tripmill.operators.grouping import merge_counts, sum_by
from tripmill.operators.trips import filter_not_null, with_calendar
from tripmill.schemas import INT, LONG, TEXT, build_schema
from tripmill.sources.store import HOUR_COUNTERS
from tripmill.sources.tableset import Table, TableSet
from tripmill.streaming.runner import start_table_sink

# Pickle the mapInArrow function by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COUNTER_KEY_SCHEMA = build_schema(city=TEXT, zone=TEXT, date=TEXT, hour=INT)
_RANK_DIGITS = 32
_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

CORRECTED_COUNTERS = Table(
    "corrected_counters",
    build_schema(_COUNTER_KEY_SCHEMA, trip_count=LONG),
    tuple(_COUNTER_KEY_SCHEMA.names),
    HOUR_COUNTERS.layout,
)


def keep_corrected_counters(
    feed: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains `corrected_counters`: latest trip versions counted by city, zone, date and hour."""
    versions = with_zone(with_calendar(filter_not_null(feed, "trip_id"))).select(
        "trip_id", _encode_version().alias("version")
    )
    # In a streaming query this is the micro-batch timestamp, which is constant across its rows and on replay.
    batch_timestamp = current_timestamp()
    batch_versions = versions.mapInArrow(
        _keep_latest_per_batch, versions.schema
    ).withColumn("batch", batch_timestamp)
    version_history = batch_versions.groupBy("trip_id").agg(
        collect_list(struct("version", "batch")).alias("arrivals")
    )
    changes = version_history.withColumn("batch", batch_timestamp).selectExpr(
        "array_max(arrivals.version) AS gained",
        "array_max(filter(arrivals, arrival -> arrival.batch != batch).version) AS lost",
    )
    with _use_rocksdb_state_store(feed.sparkSession):
        return start_table_sink(
            changes, target, CORRECTED_COUNTERS.name, _apply_count_deltas, every
        )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Default to the RocksDB state store for queries started in the block. Queries retain their startup config."""
    if spark.conf.get(_PROVIDER_SETTING, None):
        yield
        return
    spark.conf.set(_PROVIDER_SETTING, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_PROVIDER_SETTING)


def _encode_version() -> Column:
    """Encode a sortable version string: `received_at` and `message_id` in hex, then the counter key as JSON."""
    received_micros = expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', received_at)"
    )
    sort_keys = (
        lpad(F.hex(column.bitwiseXOR(-(2**63))), 16, "0")
        for column in (received_micros, col("message_id"))
    )
    return concat(*sort_keys, to_json(struct(*_COUNTER_KEY_SCHEMA.names)))


def _keep_latest_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep each trip's latest version per Arrow batch, so that heavily resent trips do not skew the shuffle."""
    for batch in batches:
        latest = (
            pa.table(batch)
            .group_by("trip_id", use_threads=False)
            .aggregate([("version", "max")])
        )
        yield from latest.rename_columns(batch.schema.names).to_batches()


def _apply_count_deltas(tables: TableSet, changes: DataFrame) -> None:
    changed_trips = changes.filter("gained IS DISTINCT FROM lost")
    signed_counts = filter_not_null(
        changed_trips.selectExpr(
            "stack(2, gained, 1L, lost, -1L) AS (version, trip_count)"
        ),
        "version",
    )
    deltas = sum_by(
        signed_counts.selectExpr(
            f"substr(version, {_RANK_DIGITS + 1}) AS key", "trip_count"
        ),
        ["key"],
    )
    decoded_deltas = deltas.select(
        from_json("key", _COUNTER_KEY_SCHEMA).alias("key"), "trip_count"
    ).select("key.*", "trip_count")
    tables.merge(CORRECTED_COUNTERS, decoded_deltas, _merge_counts_and_drop_zeros)


def _merge_counts_and_drop_zeros(
    current: DataFrame, moves: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return merge_counts(current, moves, keys).filter("trip_count > 0")
