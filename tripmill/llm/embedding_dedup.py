"""Near-duplicate embedding detection using a forest of random-projection spill trees.

Each tree node splits its vectors by a random hyperplane, and vectors close to the plane spill into both
children. Exact cosine similarity is computed only within leaves. The planes pass through the origin, so the
collision probability of two vectors depends only on their angle, and the forest is sized to meet the target
recall. Pairs are never shuffled: each leaf emits a link count and one edge per linked vector.

Near-identical vectors are not separated by the splits, so a large cluster of them creates an oversized leaf
in every tree. Vectors within half the threshold angle of that leaf's centroid form a clique: they are
guaranteed to be linked, so their links are counted without pairwise comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tripmill.llm.components import (
    connected_components,
    local_connected_components,
    with_component_id,
)
from tripmill.llm.tasks import splitmix64_hash
from tripmill.workspace import get_shuffle_partitions, stage

THRESHOLD = 0.95
RECALL = 0.999
LEAF_SIZE = 256
BLOCK_SIZE = 512
# Half the width of the overlap at a split, in standard deviations of a projection.
SPILL = 0.1
MIN_TREES = 4

_DIRECTIONS = 1024
_ROUTED_AT_ONCE = 512
_ROUNDING_MARGIN = 1e-9
_ROUTED = (
    "node long, copies long, scaled array<double>, norm double, leaves array<long>"
)
_TILE = ("leaf", "low", "high")
_FOUND = pa.schema({"node": pa.int64(), "hub": pa.int64(), "links": pa.int64()})


@dataclass(frozen=True)
class Forest:
    """An implicit forest: each node's hyperplane and child IDs are derived from its ID, so no trees are stored."""

    trees: int
    depth: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls,
        num_vectors: int,
        threshold: float,
        recall: float,
        leaf_size: int,
        seed: int = 0,
    ) -> "Forest":
        """Create a forest with about `leaf_size` vectors per leaf and enough trees for `recall` at `threshold`."""
        normal = NormalDist()
        depth = math.ceil(
            math.log(max(num_vectors / leaf_size, 2)) / -math.log(normal.cdf(SPILL))
        )
        # A split separates two vectors if their projections fall outside the overlap on opposite sides.
        step, stddev = 0.001, math.sqrt(1 - threshold**2)
        grid = np.arange(SPILL, 6, step)
        separation_prob = (
            2
            * step
            * sum(
                normal.pdf(x) * normal.cdf((-SPILL - threshold * x) / stddev)
                for x in grid
            )
        )
        miss_prob = max(1 - (1 - separation_prob) ** depth, 1e-9)
        return cls(
            max(math.ceil(math.log(1 - recall) / math.log(miss_prob)), MIN_TREES),
            depth,
            seed,
        )

    def directions(self, dimensions: int) -> np.ndarray:
        """Generate the pool of random hyperplane normals shared by all tree nodes."""
        return np.random.default_rng([self.seed, dimensions]).standard_normal(
            (_DIRECTIONS, dimensions)
        )

    def leaves(self, unit_vectors: np.ndarray, directions: np.ndarray) -> pa.ListArray:
        """Return each unit vector's leaf IDs across all trees. Each dimensionality has its own set of leaves."""
        projections = unit_vectors @ directions.T
        roots = splitmix64_hash(
            np.arange(self.trees, dtype=np.uint64)
            + np.uint64(unit_vectors.shape[1] << 32)
        )
        rows = np.repeat(np.arange(len(unit_vectors)), self.trees)
        nodes = np.tile(roots, len(unit_vectors))
        for _ in range(self.depth):
            projection = projections[rows, nodes % _DIRECTIONS]
            left_mask = projection <= SPILL
            right_mask = projection >= -SPILL
            rows = np.concatenate([rows[left_mask], rows[right_mask]])
            nodes = splitmix64_hash(
                np.concatenate([nodes[left_mask] + 1, nodes[right_mask] + 2])
            )
        order = np.argsort(rows, kind="stable")
        offsets = np.searchsorted(rows[order], np.arange(len(unit_vectors) + 1))
        return pa.ListArray.from_arrays(offsets, nodes[order].view(np.int64))


def group_similar_embeddings(
    embeddings_df: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    leaf_size: int = LEAF_SIZE,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components by cosine similarity.

    Returns one row per input row with `vec_id`, `n_links`, `component_id` (the component's minimum ID) and `kept`.

    Pairs with similarity below `threshold` are never linked. A pair exactly at the threshold is found with
    probability of about `recall`, and more similar pairs with higher probability. In leaves larger than
    `block_size`, vectors outside the clique are compared with all others block by block across tasks, so no
    candidate pairs are dropped.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, are never linked. Vectors
    of different lengths are never linked to each other. Identical vectors, including duplicate rows, are
    deduplicated before comparison. A row with a null ID can be linked but is never kept. Other columns are ignored.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError(
            f"threshold and recall must lie between 0 and 1, not {threshold} and {recall}"
        )
    is_usable = expr(
        "exists(embedding, x -> x != 0) AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    flagged_df = embeddings_df.select(
        "vec_id", "embedding", is_usable.eqNullSafe(True).alias("usable")
    )
    by_embedding = flagged_df.filter("usable").groupBy("embedding")
    distinct_df = by_embedding.agg(
        count("*").alias("copies"), F.min("vec_id").alias("least_id")
    )
    nodes_df = stage(
        distinct_df.sortWithinPartitions("embedding").withColumn(
            "node", monotonically_increasing_id()
        )
    )

    route = partial(
        _route_to_leaves,
        forest=Forest.sized_for(nodes_df.count(), threshold, recall, leaf_size, seed),
    )
    float64_df = nodes_df.selectExpr(
        "node", "copies", "CAST(embedding AS array<double>) AS embedding"
    )
    edges_df = _find_similarity_edges(
        stage(float64_df.mapInArrow(route, _ROUTED)), threshold, block_size
    )

    degrees_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
    labeled_df = with_component_id(
        nodes_df, connected_components(edges_df.select("node", "hub"))
    ).join(degrees_df, "node", "left")
    components_df = stage(
        labeled_df.selectExpr(
            "embedding", "coalesce(links, 0) + copies - 1 AS n_links", "component_id"
        )
    )
    valid_df = (
        flagged_df.filter("usable")
        .join(components_df, "embedding")
        .select("vec_id", "n_links", "component_id")
    )
    invalid_df = flagged_df.filter("NOT usable").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return valid_df.union(invalid_df).withColumn(
        "kept", expr("(vec_id = component_id) <=> true")
    )


def _find_similarity_edges(
    routed: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return edges from `node` to a connected `hub`, with partial `links` counts. No link is double-counted."""
    cliques_df = stage(_assign_cliques(routed, threshold, block_size))
    clique_stats_df = stage(
        cliques_df.groupBy("clique").agg(
            F.min("node").alias("hub"), F.sum("copies").alias("members")
        )
    )
    clique_edges_df = cliques_df.join(clique_stats_df, "clique").selectExpr(
        "node", "hub", "members - copies AS links"
    )

    tiles_df = _in_tiles(
        routed.join(cliques_df.select("node", "clique"), "node", "left"), block_size
    )
    by_tile = tiles_df.repartition(
        get_shuffle_partitions(routed.sparkSession), *_TILE
    ).groupBy(*_TILE)
    return stage(
        by_tile.applyInArrow(
            lambda tile: _compare_tile(tile, threshold), clique_edges_df.schema
        )
    ).union(clique_edges_df)


def _route_to_leaves(
    batches: Iterator[pa.RecordBatch], forest: Forest
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for same_dim_batch in _split_by_length(batch, "embedding"):
            directions = forest.directions(len(same_dim_batch["embedding"][0]))
            for start in range(0, len(same_dim_batch), _ROUTED_AT_ONCE):
                chunk = same_dim_batch.slice(start, _ROUTED_AT_ONCE)
                matrix = _rescale_rows(_to_matrix(chunk["embedding"]))
                norms = np.linalg.norm(matrix, axis=1)
                scaled = _to_list_array(matrix)
                leaves = forest.leaves(matrix / norms[:, None], directions)
                yield pa.record_batch(
                    {
                        "node": chunk["node"],
                        "copies": chunk["copies"],
                        "scaled": scaled,
                        "norm": norms,
                        "leaves": leaves,
                    }
                )


def _assign_cliques(routed: DataFrame, threshold: float, block_size: int) -> DataFrame:
    """Assign a `clique` to each vector near an oversized leaf's centroid, using the ID of the largest such leaf."""
    members_df = routed.withColumn("leaf", explode("leaves"))
    oversized_leaves_df = stage(
        members_df.groupBy("leaf").count().filter(col("count") > block_size)
    )
    oversized_members_df = members_df.join(oversized_leaves_df, "leaf").select(
        "leaf", "count", "scaled", "norm"
    )
    partial_sums_df = oversized_members_df.mapInArrow(
        _sum_per_leaf, "leaf long, count long, total array<double>"
    )
    coordinates_df = partial_sums_df.selectExpr(
        "leaf", "count", "posexplode(total) AS (axis, x)"
    )
    axis_sums_df = coordinates_df.groupBy("leaf", "count", "axis").agg(
        F.sum("x").alias("x")
    )
    centroids_df = axis_sums_df.groupBy("leaf", "count").agg(
        expr("sort_array(collect_list(struct(axis, x))).x AS centre"),
        expr("sqrt(sum(x * x)) AS centre_norm"),
    )
    dot_product = aggregate(
        zip_with("scaled", "centre", lambda x, y: x * y),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
    near_centroid_df = members_df.join(stage(centroids_df), "leaf").filter(
        dot_product > half_angle_cosine * expr("norm * centre_norm")
    )
    return near_centroid_df.groupBy("node", "copies").agg(
        max_by("leaf", struct("count", "leaf")).alias("clique")
    )


def _sum_per_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the per-leaf sums of unit vectors for each batch."""
    for batch in batches:
        for same_dim_batch in _split_by_length(batch, "scaled"):
            sorted_batch = same_dim_batch.sort_by("leaf")
            _, offsets = np.unique(sorted_batch["leaf"].to_numpy(), return_index=True)
            totals = np.add.reduceat(
                _to_matrix(sorted_batch["scaled"])
                / sorted_batch["norm"].to_numpy()[:, None],
                offsets,
            )
            yield sorted_batch.select(["leaf", "count"]).take(offsets).append_column(
                "total", _to_list_array(totals)
            )


def _in_tiles(routed: DataFrame, block_size: int) -> DataFrame:
    """Replicate each vector to the tiles (block pairs) of its leaves, hash-partitioning oversized leaves into blocks.

    A leaf's largest clique gets separate blocks, numbered last, which need no comparison with each other.
    """
    members_df = routed.withColumn("leaf", explode("leaves"))
    leaf_stats_df = (
        members_df.groupBy("leaf", "clique")
        .count()
        .groupBy("leaf")
        .agg(
            expr("sum(count) AS size"),
            expr("max(struct(if(clique IS NULL, 0, count) AS size, clique)) AS main"),
        )
    )
    oversized_leaves_df = leaf_stats_df.filter(col("size") > block_size).selectExpr(
        "leaf",
        "main.clique AS main_clique",
        f"ceil(main.size / {block_size}) AS main_blocks",
        f"ceil((size - main.size) / {block_size}) AS loose_blocks",
    )
    joined_df = members_df.join(stage(oversized_leaves_df), "leaf", "left").fillna(
        {"main_blocks": 0, "loose_blocks": 1}
    )
    in_main_clique = col("clique") == col("main_clique")
    main_blocks = col("main_blocks")
    loose_blocks = col("loose_blocks")
    block_id = when(
        in_main_clique, loose_blocks + pmod(xxhash64("node"), main_blocks)
    ).otherwise(pmod(xxhash64("node"), loose_blocks))
    other_block_ids = sequence(
        lit(0),
        when(in_main_clique, loose_blocks).otherwise(loose_blocks + main_blocks) - 1,
    )
    block_pairs_df = joined_df.filter(loose_blocks > 0).select(
        *members_df.columns,
        block_id.alias("block"),
        explode(other_block_ids).alias("other"),
    )
    return block_pairs_df.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    ).drop("other")


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare a tile's vectors and return each linked vector's row match count and component representative (`hub`)."""
    matrix = _to_matrix(tile["scaled"].combine_chunks())
    norms = tile["norm"].to_numpy()
    is_linked = np.triu(matrix @ matrix.T / np.outer(norms, norms) >= threshold, 1)
    if tile["low"][0] != tile["high"][0]:
        block_ids = tile["block"].to_numpy()
        is_linked &= block_ids[:, None] != block_ids
    if not is_linked.any():
        return _FOUND.empty_table()
    is_linked |= is_linked.T
    linked_indices = np.flatnonzero(is_linked.any(axis=1))
    tile = tile.take(linked_indices)
    is_new_link = is_linked[
        np.ix_(linked_indices, linked_indices)
    ] & ~_already_compared_mask(tile)
    nodes = tile["node"].to_numpy()
    link_counts = is_new_link @ tile["copies"].to_numpy()
    hubs = nodes[local_connected_components(len(nodes), *np.nonzero(is_new_link))]
    return pa.table([nodes, hubs, link_counts], schema=_FOUND).filter(link_counts > 0)


def _already_compared_mask(tile: pa.Table) -> np.ndarray:
    """Return a mask of pairs that share a clique or a lower-numbered leaf, so each pair is counted only once."""
    leaf_lists = tile["leaves"].combine_chunks()
    leaves = leaf_lists.flatten().to_numpy()
    row_indices = pc.list_parent_indices(leaf_lists).to_numpy()
    is_lower = leaves < tile["leaf"][0].as_py()
    lower_leaves, col_indices = np.unique(leaves[is_lower], return_inverse=True)
    membership = np.zeros((len(tile), len(lower_leaves)), np.float32)
    membership[row_indices[is_lower], col_indices] = 1
    cliques = tile["clique"].fill_null(0).to_numpy()
    in_clique = tile["clique"].is_valid().to_numpy()
    return (membership @ membership.T > 0) | (cliques[:, None] == cliques) & np.outer(
        in_clique, in_clique
    )


def _split_by_length(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    lengths = pc.list_value_length(batch[column])
    return (batch.filter(pc.equal(lengths, length)) for length in pc.unique(lengths))


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, avoiding overflow and underflow when squaring without adding rounding error."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
