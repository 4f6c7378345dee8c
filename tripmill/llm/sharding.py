"""Build evenly sized shards that co-locate linked documents, using balanced label propagation.

Linked documents start in random shards. Each iteration proposes moving them to the shard with most of their
neighbours, and quotas limit which moves are accepted (Ugander and Backstrom, 2013). Unlinked documents are assigned
last to balance the shards. Only built-in functions are used, and the iterations run on a manifest without the text.
"""

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bool_or,
    coalesce,
    col,
    crc32,
    expr,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    sha2,
    struct,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from tripmill.llm.columns import unique_column_name, text_or_empty
from tripmill.llm.queues import Queue
from tripmill.workspace import IterationCheckpoint, stage

RECORD_OVERHEAD_BYTES = 16
IMBALANCE_TOLERANCE = 0.01
MAX_PASSES = 8


def build_document_manifest(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, its stored record `size`, and the CRC-32 and SHA-256 of its text.

    A null text counts as zero bytes and has the CRC of the empty string and a null SHA-256.
    """
    return docs.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty()).alias("text_crc32"),
        _text_sha256(),
    )


def find_duplicate_edges(manifest: DataFrame) -> DataFrame:
    """Return one edge per duplicate (not per pair) to the smallest id with the same text, treating null as empty."""
    digests = manifest.select(
        "doc_id", coalesce("text_sha256", unhex(sha2(lit(""), 256))).alias("digest")
    )
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    duplicate_groups = stage(groups.filter("copies > 1"))
    return (
        digests.join(duplicate_groups, "digest")
        .filter("doc_id != original")
        .select("doc_id", "original")
    )


def assign_shards(
    manifest: DataFrame,
    edges: DataFrame,
    shards: int,
    tolerance: float = IMBALANCE_TOLERANCE,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Assign each manifest row a zero-based `shard` and a contiguous, zero-based `slot` within that shard.

    `manifest` needs `doc_id` and `size` and is read several times, so stage it first. `edges` has two id columns.
    Linked documents may fill a shard up to (1 + `tolerance`) times the mean shard size, so larger groups are
    split. No shard exceeds that capacity by more than one document.

    Linked rows that share an id move together. Rows with a null id have no edges, and a null size counts as 0.
    Duplicate edges, self-loops and edges to unknown ids are ignored. Ties are broken by a hash of the id, so the
    result is deterministic.
    """
    if shards < 1 or tolerance < 0:
        raise ValueError(
            f"there must be at least one shard and no negative slack, not {shards} and {tolerance}"
        )
    manifest = manifest.drop("shard", "slot").fillna(0, ["size"])
    total_size, mean_size = (
        stat or 0 for stat in manifest.agg(F.sum("size"), avg("size")).first()
    )
    linked = _propagate_labels(
        manifest, edges, shards, total_size / shards * (1 + tolerance), max_passes
    )

    with_shards = stage(
        manifest.join(linked.select("doc_id", "shard"), "doc_id", "left")
    )
    assigned = with_shards.filter("shard IS NOT NULL")
    unassigned = with_shards.filter("shard IS NULL")
    # Assign small documents last to correct the imbalance left by the large ones.
    for size_filter in (col("size") > mean_size, col("size") <= mean_size):
        assigned = assigned.unionByName(
            stage(
                _balance_unassigned_rows(
                    assigned, unassigned.filter(size_filter), shards
                )
            )
        )
    return _shuffled_queue(manifest, "shard").with_sum_ahead(assigned, "slot", lit(1))


def write_shards(docs: DataFrame, assigned: DataFrame, output_path: str) -> None:
    """Write the document texts to the new directory `output_path`, partitioned by shard.

    `assigned` is the output of `build_document_manifest` after `assign_shards`. A large shard is written by
    several tasks, with each file holding a sorted range of its slots.
    """
    texts = stage(docs.select(_text_sha256(), "text").dropDuplicates(["text_sha256"]))
    records = assigned.select("shard", "slot", "doc_id", "text_sha256").join(
        texts, "text_sha256", "left"
    )
    records.drop("text_sha256").orderBy("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_path)


def _propagate_labels(
    manifest: DataFrame,
    raw_edges: DataFrame,
    shards: int,
    capacity: float,
    max_passes: int,
) -> DataFrame:
    """Return the `shard` of each linked `doc_id` that fits within the shard's capacity."""
    spark = manifest.sparkSession
    directed_edges = raw_edges.toDF("doc_id", "neighbour").filter("doc_id != neighbour")
    symmetric_edges = directed_edges.selectExpr(
        "stack(2, doc_id, neighbour, neighbour, doc_id) AS (doc_id, neighbour)"
    )
    edges = stage(symmetric_edges.distinct())
    sizes = manifest.groupBy("doc_id").agg(F.sum("size").alias("size"))
    initial_shard = pmod(F.hash("doc_id"), lit(shards))
    node_checkpoint = IterationCheckpoint(spark)
    proposal_checkpoint = IterationCheckpoint(spark)
    move_checkpoint = IterationCheckpoint(spark)
    degrees = edges.groupBy("doc_id").agg(F.count("*").alias("degree"))
    nodes = node_checkpoint.stage(
        sizes.join(degrees, "doc_id").withColumn("shard", initial_shard)
    )

    idle_passes = 0
    for iteration in range(max_passes):
        proposals = proposal_checkpoint.stage(
            _propose_moves(nodes, edges, follow_lower=iteration % 2 == 0)
        )
        moves = (
            proposals
            if proposals.isEmpty()
            else move_checkpoint.stage(
                _select_moves_within_quota(proposals, nodes, capacity)
            )
        )
        idle_passes = idle_passes + 1 if moves.isEmpty() else 0
        if idle_passes == 2:
            break
        if not idle_passes:
            with_targets = nodes.join(
                moves.select("doc_id", "target"), "doc_id", "left"
            )
            nodes = node_checkpoint.stage(
                with_targets.withColumn("shard", coalesce("target", "shard")).drop(
                    "target"
                )
            )

    # Random initialisation, or swapping documents of unequal size, can overfill a shard. Leave the overflow unassigned.
    with_offsets = _shuffled_queue(nodes, "shard").with_sum_ahead(
        nodes, "ahead", col("size")
    )
    return with_offsets.filter(col("ahead") + col("size") <= capacity)


def _propose_moves(nodes: DataFrame, edges: DataFrame, follow_lower: bool) -> DataFrame:
    """Return the documents whose move to a `target` shard would reduce the edge cut, with the reduction as `gain`.

    `crowd` is the minimum degree among their neighbours in the target shard.

    Neighbours that moved simultaneously would swap shards indefinitely. To prevent this oscillation, iterations
    alternate between following only neighbours with a lower id and only those with a higher id.
    """
    neighbours = edges.join(
        nodes.selectExpr("doc_id AS neighbour", "shard AS target", "degree"),
        "neighbour",
    )
    can_follow = (col("neighbour") < col("doc_id")) == follow_lower
    votes = neighbours.groupBy("doc_id", "target").agg(
        F.count("*").alias("votes"),
        bool_or(can_follow).alias("leads"),
        F.min("degree").alias("crowd"),
    )
    is_current_shard = col("target") == col("shard")
    candidate = struct(
        "votes", F.hash("doc_id", "target").alias("lot"), "target", "crowd"
    )
    best_targets = (
        votes.join(nodes, "doc_id")
        .groupBy("doc_id", "size", "shard")
        .agg(
            F.max(when(col("leads") & ~is_current_shard, candidate)).alias("best"),
            F.sum(when(is_current_shard, col("votes")).otherwise(0)).alias("at_home"),
        )
    )
    gains = best_targets.selectExpr(
        "doc_id",
        "size",
        "shard",
        "best.target",
        "best.crowd",
        "best.votes - at_home AS gain",
    )
    return gains.filter("gain > 0")


def _select_moves_within_quota(
    proposals: DataFrame, nodes: DataFrame, capacity: float
) -> DataFrame:
    """Return the proposed moves that fit the quota of their shard pair, prioritising the highest gain.

    Two shards may always swap equal amounts. Any excess shares the target's free capacity proportionally.
    Ties favour a smaller `crowd` (neighbour degree), so a group too large for one shard does not split others.
    """
    bidirectional_flows = proposals.selectExpr(
        "stack(2, shard, target, size, 0L, target, shard, 0L, size)"
    )
    flows = bidirectional_flows.toDF("shard", "target", "asked", "offered").groupBy(
        "shard", "target"
    )
    excess = greatest(F.sum("asked") - F.sum("offered"), lit(0))
    loads = nodes.groupBy(col("shard").alias("target")).agg(F.sum("size").alias("load"))
    free_capacity = greatest(capacity - col("load"), lit(0))
    rejected_fraction = 1 - least(
        try_divide(free_capacity, F.sum("excess").over(Window.partitionBy("target"))),
        lit(1),
    )
    quotas = (
        flows.agg(F.sum("asked").alias("asked"), excess.alias("excess"))
        .join(loads, "target")
        .select(
            "shard",
            "target",
            (col("asked") - rejected_fraction * col("excess")).alias("quota"),
        )
    )
    priority = [-col("gain"), floor(log2("crowd"))]
    queue = Queue.by_lot(
        proposals.sparkSession, xxhash64("doc_id"), ["shard", "target"], first=priority
    )
    subtotals = queue.subtotals(proposals, col("size")).join(
        quotas, expr("cell.shard = shard AND cell.target = target")
    )
    with_offsets = queue.with_sum_ahead(
        proposals, "ahead", col("size"), subtotals.drop("shard", "target")
    )
    return with_offsets.filter("ahead + size <= quota")


def _balance_unassigned_rows(
    assigned: DataFrame, unassigned: DataFrame, shards: int
) -> DataFrame:
    """Distribute the `unassigned` rows so that the least loaded shards reach a common size (water-filling)."""
    size_by_shard = dict(
        assigned.unionByName(unassigned).groupBy("shard").agg(F.sum("size")).collect()
    )
    loads = [size_by_shard.get(shard, 0) for shard in range(shards)]
    unassigned_size = size_by_shard.get(None, 0)
    target_load = min(
        (unassigned_size + load_sum) / count
        for count, load_sum in enumerate(accumulate(sorted(loads)), start=1)
    )
    shard_offsets = list(
        accumulate((max(target_load - load, 0.0) for load in loads[:-1]), initial=0.0)
    )
    offset_col = unique_column_name(unassigned, "ahead")
    with_offsets = _shuffled_queue(unassigned).with_sum_ahead(
        unassigned, offset_col, col("size")
    )
    return with_offsets.withColumn(
        "shard", _binary_search_floor(shard_offsets, col(offset_col) + col("size") / 2)
    ).drop(offset_col)


def _binary_search_floor(sorted_values: list[float], value: Column) -> Column:
    """Return the index of the last element that does not exceed `value`, using binary search."""
    values_array = from_json(lit(json.dumps(sorted_values)), "array<double>")
    steps = lit([1 << bit for bit in reversed(range(len(sorted_values).bit_length()))])

    def advance_index(index: Column, step: Column) -> Column:
        return when(get(values_array, index + step) <= value, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance_index)


def _shuffled_queue(df: DataFrame, *group_cols: str) -> Queue:
    """Return a pseudo-random ordering. The hash includes `group_cols`, so different groupings are uncorrelated."""
    return Queue.by_lot(
        df.sparkSession, xxhash64("doc_id", "size", *group_cols), group_cols
    )


def _text_sha256() -> Column:
    return unhex(sha2("text", 256)).alias("text_sha256")
