"""Exact next-byte counts for each context in a corpus.

A *gram* is an integer with a text byte in its lowest byte and the five preceding bytes above it. A *context* is the
last one to five preceding bytes prefixed with a 1 bit, and a *suffix* is a context with the next byte appended.
The most frequent contexts are sent to every task. The rest are partitioned into *shards* of bounded size. A task
sends one request to each shard holding contexts it needs, and receives one response with their counts.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, lit, log2, sequence, size

from tripmill.llm.tasks import serialize_table, deserialize_table
from tripmill.workspace import get_shuffle_partitions, stage

CONTEXT_ORDERS = (1, 2, 3, 4, 5)

# Right shifts that truncate a suffix to its context plus the first 0 to 8 bits of the next byte.
_SHIFTS = np.arange(8, -1, -1)
_SUFFIX_BYTES = 16 + 2 * len(_SHIFTS)
_SUFFIXES_PER_SHARD = 500_000
# A context modulo this prime depends on all of its bytes, which distributes contexts evenly across shards.
_PRIME = 1_000_003
# Each shard replica serves roughly the load that this many requesters generate across all shards.
_REQUESTERS_PER_REPLICA = 16
_EMPTY_CONTEXTS = pa.schema(
    {"context": pa.int64(), "followers": pa.list_(pa.int64())}
).empty_table()


class ContextCounts(NamedTuple):
    """Lookup table of sorted suffixes (`endings`) and their cumulative counts (`sums`) for a set of contexts.

    `back` and `ahead` are offsets to the first and last entries with the same context and first 0 to 8 next-byte bits.
    """

    endings: np.ndarray
    sums: np.ndarray
    back: np.ndarray
    ahead: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "ContextCounts":
        """Build the table from distinct rows of a `context` and its `followers`, each packed as `count << 8 | byte`."""
        lists = rows["followers"].combine_chunks()
        followers = lists.flatten().to_numpy()
        suffixes = (
            rows["context"].to_numpy().repeat(lists.value_lengths().to_numpy()) << 8
            | followers & 255
        )
        sort_order = np.argsort(suffixes)
        # Zero-count sentinels at both ends give every binary search two neighbours.
        suffixes = np.concatenate([[0], suffixes[sort_order], [np.iinfo(np.int64).max]])
        cumulative_counts = np.concatenate(
            [[0, 0], followers[sort_order] >> 8, [0]]
        ).cumsum()
        indices, (back, ahead) = np.arange(len(suffixes)), np.empty(
            (2, len(_SHIFTS), len(suffixes)), np.uint8
        )
        for depth, shift in enumerate(_SHIFTS):
            group_starts = np.flatnonzero(np.diff(suffixes >> shift, prepend=-1))
            group_sizes = np.diff(group_starts, append=len(suffixes))
            back[depth] = indices - group_starts.repeat(group_sizes)
            ahead[depth] = (group_starts + group_sizes - 1).repeat(
                group_sizes
            ) - indices
        return cls(suffixes, cumulative_counts, back, ahead)

    @classmethod
    def of_answers(cls, responses: pa.Table) -> "ContextCounts":
        """Build the table from the `look_up_contexts` responses for one requester."""
        return cls.of(
            pa.concat_tables(
                [deserialize_table(blob) for blob in responses["answer"]]
                or [_EMPTY_CONTEXTS]
            )
        )

    def sharing(self, suffixes: np.ndarray) -> np.ndarray:
        """Count how often each suffix's context was followed by a byte with the same first 0 to 8 bits.

        The result has one column per suffix. Lookups are fastest when `suffixes` is sorted in ascending order.
        """
        insert_at = self.endings.searchsorted(suffixes)
        # The longest common bit prefix is always with one of the two entries next to the insertion point.
        left_xor = self.endings.take(insert_at - 1) ^ suffixes
        right_xor = self.endings.take(insert_at) ^ suffixes
        nearest = insert_at - (left_xor < right_xor)
        min_xor = np.minimum(left_xor, right_xor)
        counts = self.sums[1:].take(nearest + self.ahead.take(nearest, axis=1))
        counts -= self.sums.take(nearest - self.back.take(nearest, axis=1))
        counts *= min_xor < 1 << _SHIFTS[:, None]
        return counts

    def lacking(self, grams: np.ndarray) -> np.ndarray:
        """Return the distinct contexts of `grams` missing from this table, which must hold the most frequent ones."""
        contexts, missing = grams >> 8, []
        # A shorter context is at least as frequent as a longer one, so it can only be missing if the longer one is.
        for order in reversed(CONTEXT_ORDERS):
            contexts = (
                np.sort(pa.array(contexts & (1 << 8 * order) - 1).unique())
                | 1 << 8 * order
            )
            contexts = contexts[
                self.endings.take(self.endings.searchsorted(contexts << 8)) >> 8
                != contexts
            ]
            missing.append(contexts)
        return np.concatenate(missing)


class RareContexts(NamedTuple):
    """A `table` of serialised `contexts` per `shard`, and the total number of `shards`."""

    table: DataFrame
    shards: int


def count_contexts(
    grams: DataFrame, max_table_bytes: int
) -> tuple[ContextCounts, RareContexts | None]:
    """Return counts for the most frequent contexts that fit in `max_table_bytes`, and shards for the rest, if any."""
    exprs = ", ".join(
        f"shiftright(gram, 8) & {(1 << 8 * order) - 1}L | {1 << 8 * order}L"
        for order in CONTEXT_ORDERS
    )
    contexts = stage(
        grams.selectExpr(
            f"explode(array({exprs})) AS context", "gram & 255 AS byte", "count"
        )
        .groupBy("context", "byte")
        .agg(F.sum("count").alias("count"))
        .repartition("context")
        .groupBy("context")
        .agg(
            F.sum("count").alias("total"),
            expr("collect_list(shiftleft(count, 8) | byte) AS followers"),
        )
    )
    histogram = contexts.groupBy(floor(8 * log2("total"))).agg(
        F.min("total"), F.sum(size("followers"))
    )
    total_bytes, min_frequency = 0, math.inf
    for _, bucket_min, num_suffixes in sorted(histogram.collect(), reverse=True):
        total_bytes += num_suffixes * _SUFFIX_BYTES
        min_frequency = bucket_min if total_bytes <= max_table_bytes else min_frequency
    is_common = col("total") >= min_frequency
    common = ContextCounts.of(contexts.filter(is_common).drop("total").toArrow())
    if total_bytes <= max_table_bytes:
        return common, None
    num_shards = max(
        math.ceil(
            (total_bytes // _SUFFIX_BYTES - len(common.endings)) / _SUFFIXES_PER_SHARD
        ),
        1,
    )
    rare = contexts.filter(~is_common).selectExpr(
        f"context % {_PRIME} % {num_shards} AS shard", "context", "followers"
    )
    shards_df = stage(
        repartition_and_group(rare, "shard").applyInArrow(
            _pack_shard, "shard long, contexts binary"
        )
    )
    return common, RareContexts(shards_df, num_shards)


def build_context_requests(
    contexts: np.ndarray, shards: int, rows: int = 1
) -> pa.MapArray:
    """Build a map array of length `rows` whose first row maps each shard to the contexts requested from it."""
    shard_ids = contexts % _PRIME % shards
    sort_order = np.argsort(shard_ids, kind="stable")
    unique_shard_ids, starts = np.unique(shard_ids[sort_order], return_index=True)
    requests = [
        serialize_table(pa.table({"context": part}))
        for part in np.split(contexts[sort_order], starts)[1:]
    ]
    offsets = [0] + [len(unique_shard_ids)] * rows
    return pa.MapArray.from_arrays(
        offsets, pa.array(unique_shard_ids), pa.array(requests, pa.binary())
    )


def look_up_contexts(
    staged_df: DataFrame, rare: RareContexts, id_col: str
) -> DataFrame:
    """Return an `answer` to each of the `requests` in `staged_df`, keyed by the requester ID in `id_col`.

    Unseen contexts are omitted. Shards are replicated in proportion to the requester count to bound group sizes.
    """
    num_requesters = staged_df.select(id_col).distinct().count()
    num_replicas = max(
        math.ceil(num_requesters / (_REQUESTERS_PER_REPLICA * rare.shards)), 1
    )
    requests = staged_df.selectExpr(
        f"{id_col} AS asker",
        f"pmod(hash({id_col}), {num_replicas}) AS copy",
        "explode(requests) AS (shard, request)",
    )
    replicas = rare.table.withColumn(
        "copy", explode(sequence(lit(0), lit(num_replicas - 1)))
    )
    grouped = repartition_and_group(requests, "shard", "copy").cogroup(
        repartition_and_group(replicas, "shard", "copy")
    )
    return grouped.applyInArrow(
        _answer_requests, "asker long, answer binary"
    ).withColumnRenamed("asker", id_col)


def repartition_and_group(rows: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` with a fixed partition count, so Spark does not coalesce small but compute-heavy partitions."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys).groupBy(
        *keys
    )


def _pack_shard(rows: pa.Table) -> pa.Table:
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "contexts": [
                serialize_table(rows.drop_columns("shard").sort_by("context"))
            ],
        }
    )


def _answer_requests(requests: pa.Table, shard: pa.Table) -> pa.Table:
    rows = deserialize_table(shard["contexts"][0]) if len(shard) else _EMPTY_CONTEXTS
    # A trailing sentinel keeps every binary search result in bounds.
    keys = np.append(rows["context"], np.iinfo(np.int64).max)
    responses = []
    for request in requests["request"]:
        contexts = deserialize_table(request)["context"].to_numpy()
        indices = keys.searchsorted(contexts)
        responses.append(
            serialize_table(
                rows.take(indices[keys[indices] == contexts]).cast(
                    _EMPTY_CONTEXTS.schema
                )
            )
        )
    return pa.table(
        {"asker": requests["asker"], "answer": pa.array(responses, pa.binary())}
    )
