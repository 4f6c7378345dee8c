"""Near-duplicate detection with SimHash, matching similar fingerprints by meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance `radius` if and only if some third value lies within half that
distance of both. Each distinct fingerprint therefore emits the values in its Hamming ball, and shuffling on those
values co-locates similar fingerprints. Fingerprints are deduplicated first, so the number of rows per shuffle key
is bounded by the size of one ball.
"""

from itertools import combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    first,
    isnull,
    lit,
    row_number,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from tripmill.llm.columns import document_key, unique_column_name
from tripmill.llm.components import connected_components, with_component_id
from tripmill.llm.tasks import apply_text_udf
from tripmill.workspace import get_shuffle_partitions, stage

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
HASH_SEED = 42
# At this radius each fingerprint emits 2,081 values; at the next it would emit 43,745.
MAX_HAMMING_RADIUS = 4


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit fingerprint of the bits set in more than half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text with too few words is one shingle, and a text with none returns zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return (`fingerprint`, `hub`) edges that connect all distinct fingerprints within Hamming distance `radius`.

    Fingerprints that emit the same variant are linked to the one closest to it instead of pairwise. This gives
    the same connected components with fewer edges than there are fingerprints sharing the variant.
    """
    if not 0 <= radius <= MAX_HAMMING_RADIUS:
        raise ValueError(
            f"the radius must be from 0 to {MAX_HAMMING_RADIUS} bits, not {radius}"
        )
    repartitioned = fingerprints.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    with_masks = repartitioned.select(
        "fingerprint", explode(_hamming_ball_masks((radius + 1) // 2)).alias("flips")
    )
    variants = with_masks.selectExpr("fingerprint", "fingerprint ^ flips AS variant")
    variant_window = Window.partitionBy("variant").orderBy(
        expr("bit_count(fingerprint ^ variant)"), "fingerprint"
    )
    candidate_edges = variants.select(
        "fingerprint", first("fingerprint").over(variant_window).alias("hub")
    )
    return candidate_edges.filter(
        expr("bit_count(fingerprint ^ hub)").between(1, radius)
    ).distinct()


def group_by_simhash(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Null and empty texts have fingerprint zero and are linked like any other. Texts are never truncated. Null ids
    sort last, so `component_id` is null only if every id in the component is null. Duplicate rows are preserved,
    and other columns are ignored.
    """
    return _compute_groups(docs, shingle_words, radius).select(
        "key.doc_id",
        col("node").alias("fingerprint"),
        col("component_id.key.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep only the row with the smallest id in each `group_by_simhash` component, with all its columns.

    Ties on id are broken by a hash of the text. Exact duplicates are reduced to one row.
    """
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "copy")
    canonical_keys = (
        _compute_groups(docs, shingle_words, radius)
        .filter("key = component_id.key")
        .select(col("key").alias(key_col))
    )
    dedup_window = Window.partitionBy(key_col).orderBy(
        to_json(struct("*").dropFields("text"))
    )
    # Match the other side's join key type exactly so that the window and the join share one shuffle.
    keyed = docs.withColumn(
        key_col, document_key().cast(canonical_keys.schema[key_col].dataType)
    )
    ranked = keyed.withColumn(row_number_col, row_number().over(dedup_window))
    return (
        ranked.filter(col(row_number_col) == 1)
        .join(canonical_keys.distinct(), key_col, "semi")
        .drop(key_col, row_number_col)
    )


def _compute_groups(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's `key` and fingerprint (`node`), with its component's canonical key as `component_id.key`."""
    if shingle_words < 1:
        raise ValueError(f"a shingle has at least one word, not {shingle_words}")
    hashed = apply_text_udf(lambda text: (simhash(text, shingle_words),), "node long")
    fingerprints = stage(
        docs.select(document_key().alias("key"), hashed["node"].alias("node"))
    )
    nulls_last_key = struct(isnull("key.doc_id").alias("unnamed"), "key")
    nodes = stage(
        fingerprints.groupBy("node").agg(F.min(nulls_last_key).alias("least_id"))
    )
    roots = connected_components(
        find_fingerprint_edges(nodes.selectExpr("node AS fingerprint"), radius)
    )
    return fingerprints.join(stage(with_component_id(nodes, roots)), "node")


def _hamming_ball_masks(max_bits: int) -> Column:
    """Return an array of all 64-bit masks with at most `max_bits` bits set."""
    masks = (
        sum(1 << bit for bit in positions)
        for size in range(max_bits + 1)
        for positions in combinations(range(64), size)
    )
    return lit(np.fromiter(masks, np.uint64).view(np.int64))
