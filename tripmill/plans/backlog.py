"""Incremental processing of the feed backlog, oldest messages first."""

from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tripmill.functions.wallclock import timestamp_ntz_literal
from tripmill.operators.grouping import union_all
from tripmill.operators.versions import message_order


class HighWaterMark(NamedTuple):
    """The last processed message in a backlog and the cumulative row count through that message."""

    received_at: str
    message_id: int
    rows: int


def split_by_arrival(feed: DataFrame, num_increments: int) -> dict[str, DataFrame]:
    """Split a backlog into `num_increments` named increments over equal `received_at` intervals, oldest first.

    Boundaries and names are deterministic for a given backlog, but the names change when it grows. This suits
    jobs that deduplicate against stored rows. Jobs that only update counters must use `get_increments_after`.
    """
    min_ts, max_ts, row_count = feed.agg(
        F.min("received_at"), F.max("received_at"), count("*")
    ).first()
    if min_ts is None:
        return {}
    bounds = [
        (min_ts + (max_ts - min_ts) * index / num_increments).isoformat()
        for index in range(num_increments + 1)
    ]
    increments = {}
    for index, (start, end) in enumerate(pairwise(bounds), start=1):
        ts = col("received_at")
        before_end = (
            ts <= timestamp_ntz_literal(end)
            if index == num_increments
            else ts < timestamp_ntz_literal(end)
        )
        increments[f"{start}/{end}/{index}/{row_count}"] = feed.filter(
            (ts >= timestamp_ntz_literal(start)) & before_end
        )
    return increments


def get_increments_after(
    feed: DataFrame, mark: list | None, max_increments: int
) -> dict[HighWaterMark, DataFrame]:
    """Split rows after the high-water `mark` into up to `max_increments` increments, each keyed by its new mark.

    Jobs commit each mark with its increment, so rows are counted exactly once as the backlog is appended to.
    Raises `ValueError` if there are more rows at or below the mark than were processed, because late-arriving
    rows cannot be distinguished from those already counted.
    """
    row_count = 0
    if mark:
        received_at, message_id, row_count = mark
        last = struct(timestamp_ntz_literal(received_at), lit(message_id).cast("long"))
        if (actual := feed.filter(message_order() <= last).count()) > row_count:
            raise ValueError(
                f"{actual - row_count} more rows were received by {received_at}; add them as a named load"
            )
        feed = feed.filter(message_order() > last)
    batches = list(split_by_arrival(feed, max_increments).values())
    increments = {}
    if batches:
        indexed = union_all(
            *(
                batch.withColumn("span", lit(index))
                for index, batch in enumerate(batches)
            )
        )
        for index, last, size in sorted(
            indexed.groupBy("span").agg(F.max(message_order()), count("*")).collect()
        ):
            row_count += size
            increments[
                HighWaterMark(last.received_at.isoformat(), last.message_id, row_count)
            ] = batches[index]
    return increments
