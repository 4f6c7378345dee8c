"""Distributed connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, least

from tripmill.workspace import IterationCheckpoint, stage

_BATCHES_PER_CONTRACTION = 100


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with its `root`, the smallest node in its component.

    `input_edges` has two long columns. Edges are undirected and may repeat; self-loops and null endpoints are
    ignored. The iteration count is logarithmic in component size, and no iteration increases the edge count.
    High-degree nodes are handled by partial aggregation and by joins whose skewed partitions Spark can split.
    """
    spark = input_edges.sparkSession
    edge_checkpoint = IterationCheckpoint(spark)
    summary_checkpoint = IterationCheckpoint(spark)
    min_checkpoint = IterationCheckpoint(spark)
    distinct_edges = (
        input_edges.toDF("node", "other").filter("node != other").distinct()
    )
    edges = distinct_edges.mapInArrow(_contract_edges, "node long, other long")
    while True:
        edges = edge_checkpoint.stage(edges)
        is_smaller_neighbour = col("other") < col("node")
        summary = summary_checkpoint.stage(
            edges.union(edges.select("other", "node"))
            .groupBy("node")
            .agg(
                least("node", F.min("other")).alias("root"),
                (bool_or(is_smaller_neighbour) & (count("*") > 1)).alias("unsettled"),
            )
        )
        if summary.filter("unsettled").isEmpty():
            return summary.select("node", "root")
        large_star = edges.join(
            summary.selectExpr("node AS other", "root"), "other"
        ).select("node", "root")
        min_roots = min_checkpoint.stage(
            large_star.groupBy("node").agg(F.min("root").alias("other"))
        )
        small_star = large_star.join(min_roots, "node").selectExpr(
            "explode(array(node, root)) AS node", "other"
        )
        edges = small_star.filter("node != other").distinct()


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph with zero-based node IDs."""
    roots = np.arange(num_nodes)
    while not np.array_equal(src_roots := roots[src], dst_roots := roots[dst]):
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each bounded chunk of edges into stars, with every edge pointing from a node to a smaller one."""
    while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[
            local_connected_components(len(nodes), *np.split(node_indices, 2))
        ]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "other": roots[nodes != roots]}
        )


def with_component_id(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace `least_id` in `members` with `component_id`, the minimum `least_id` in the component of each `node`."""
    joined_df = members.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    min_ids = stage(
        members.join(roots, "node")
        .groupBy("root")
        .agg(F.min("least_id").alias("component_id"))
    )
    component_id = coalesce("component_id", "least_id")
    return (
        joined_df.join(min_ids, "root", "left")
        .withColumn("component_id", component_id)
        .drop("root", "least_id")
    )
