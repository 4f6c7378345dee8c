"""Test embedding deduplication against a brute-force pairwise comparison."""

import math
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_rows_equal, rows_of
from tests.llm.brute_force import component_min_ids
from tests.llm.samples import add_conflicting_columns
from tests.samples import read_rows
from tripmill.llm import embedding_dedup, queries
from tripmill.llm.embedding_dedup import Forest, group_similar_embeddings


def make_vectors_at_cosine(
    unit_vecs: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.standard_normal(unit_vecs.shape)
    orthogonal -= (orthogonal * unit_vecs).sum(axis=1, keepdims=True) * unit_vecs
    return cosine * unit_vecs + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def random_unit_vectors(count: int, rng: np.random.Generator) -> np.ndarray:
    vectors = rng.standard_normal((count, 32))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def create_vectors_df(spark, rows: list[tuple]):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    def normalize(vector: list | None) -> np.ndarray | None:
        is_valid = (
            vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else None

    unit_vecs = {
        i: unit_vec
        for i, (_, vector) in enumerate(rows)
        if (unit_vec := normalize(vector)) is not None
    }
    same_dim_pairs = (
        (a, b)
        for a, b in combinations(unit_vecs, 2)
        if len(unit_vecs[a]) == len(unit_vecs[b])
    )
    edges = [(a, b) for a, b in same_dim_pairs if unit_vecs[a] @ unit_vecs[b] >= 0.95]
    ids = [vec_id for vec_id, _ in rows]
    degrees = np.bincount(np.ravel(edges).astype(int), minlength=len(rows)).tolist()
    groups = zip(ids, degrees, component_min_ids(ids, edges), strict=True)
    return [
        (vec_id, degree, min_id, vec_id is not None and vec_id == min_id)
        for vec_id, degree, min_id in groups
    ]


def test_matches_brute_force_on_edge_cases_chains_and_multi_block_cluster(
    spark, as_if_large
):
    rng = np.random.default_rng(0)
    unit_vecs = random_unit_vectors(40, rng)
    chain = [[math.cos(0.25 * step), math.sin(0.25 * step)] for step in range(8)]
    cluster = np.vstack(
        [
            make_vectors_at_cosine(unit_vecs[[0] * 45], cosine, rng)
            for cosine in (0.975, 0.987, 0.999)
        ]
    )
    vectors = np.vstack(
        [
            unit_vecs,
            make_vectors_at_cosine(unit_vecs, 0.9501, rng),
            make_vectors_at_cosine(unit_vecs, 0.9499, rng),
            cluster,
        ]
    ).tolist()
    vectors += [
        *chain,
        *[vectors[1]] * 60,
        [1e300, 0.0],
        [1e-300, 0.0],
        [1.0, -0.0],
        [1.0],
        [-1.0],
    ]
    vectors += [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 0.0]] * 2
    rows = [
        *enumerate(vectors),
        (2, vectors[2]),
        (None, vectors[3]),
        (None, [1.0, 2.0, 3.0]),
        (None, None),
    ]
    actual = group_similar_embeddings(
        create_vectors_df(spark, rows), recall=1 - 1e-7, leaf_size=64, block_size=32
    )
    assert_rows_equal(actual, brute_force_groups(rows))


def test_default_settings_find_pairs_at_similarity_threshold(spark):
    rng = np.random.default_rng(1)
    unit_vecs = random_unit_vectors(1500, rng)
    rows = list(
        enumerate(
            np.vstack(
                [unit_vecs, make_vectors_at_cosine(unit_vecs, 0.95001, rng)]
            ).tolist()
        )
    )
    actual = rows_of(group_similar_embeddings(create_vectors_df(spark, rows)))
    assert sum(
        degree == 1 and min_id == vec_id % 1500 for vec_id, degree, min_id, _ in actual
    ) >= 0.99 * len(rows)
    assert max(degree for _, degree, _, _ in actual) == 1


@pytest.mark.parametrize("vectors", [10**5, 10**9])
def test_forest_sized_for_large_table_meets_target_recall(vectors):
    rng = np.random.default_rng(2)
    forest = Forest.sized_for(vectors, 0.95, 0.99, 256)
    unit_vecs = random_unit_vectors(1000, rng)
    leaf_ids = (
        forest.leaves(batch, forest.directions(32)).to_pylist()
        for batch in (unit_vecs, make_vectors_at_cosine(unit_vecs, 0.95, rng))
    )
    assert (
        np.mean(
            [
                not set(left).isdisjoint(right)
                for left, right in zip(*leaf_ids, strict=True)
            ]
        )
        >= 0.98
    )


def test_large_near_duplicate_group_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    tiles = []
    in_tiles = embedding_dedup._in_tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_in_tiles",
        lambda *args: tiles.append(in_tiles(*args)) or tiles[-1],
    )
    unit_vecs = random_unit_vectors(200, rng)
    rows = list(
        enumerate(
            np.vstack(
                [unit_vecs, make_vectors_at_cosine(unit_vecs[[0] * 3000], 0.998, rng)]
            ).tolist()
        )
    )
    actual = (
        group_similar_embeddings(create_vectors_df(spark, rows), block_size=64)
        .groupBy("n_links", "kept")
        .count()
    )
    assert_rows_equal(actual, [(0, True, 199), (3000, True, 1), (3000, False, 3000)])
    assert tiles[0].count() < 20 * len(rows)


def test_embedding_near_duplicates_query_matches_brute_force(spark, data_dir):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(data_dir, "embeddings")
    ]
    assert_rows_equal(
        queries.embedding_near_duplicates(spark, data_dir), brute_force_groups(rows)
    )
