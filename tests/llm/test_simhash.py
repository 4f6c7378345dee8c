"""Test SimHash grouping against a brute-force pairwise comparison."""

import random

import pytest

from tests.compare import assert_rows_equal, rows_of
from tests.llm.brute_force import (
    close_pairs,
    fingerprint,
    min_node_by_component,
    component_min_ids,
)
from tests.llm.samples import (
    add_conflicting_columns,
    make_doc,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
)
from tests.samples import read_rows
from tripmill.llm import queries
from tripmill.llm.simhash import (
    find_fingerprint_edges,
    drop_near_duplicates,
    group_by_simhash,
)


def expected_groups(
    rows: list[dict], shingle_words: int = 3, radius: int = 2
) -> list[tuple]:
    ids = [row["doc_id"] for row in rows]
    fingerprints = [fingerprint(row["text"], shingle_words) for row in rows]
    return list(
        zip(
            ids,
            fingerprints,
            component_min_ids(ids, close_pairs(fingerprints, radius)),
            strict=True,
        )
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_edges_are_within_hamming_radius_and_preserve_connected_components(
    spark, radius
):
    rng = random.Random(radius)
    values = sorted(
        {
            sum(1 << bit for bit in rng.sample(range(0, 63, 2), rng.randint(0, 5)))
            for _ in range(90)
        }
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = rows_of(find_fingerprint_edges(fingerprints_df, radius))
    assert all(0 < (src ^ dst).bit_count() <= radius for src, dst in edges)
    all_pairs = [(values[i], values[j]) for i, j in close_pairs(values, radius)]
    assert min_node_by_component(values, edges) == min_node_by_component(
        values, all_pairs
    )


@pytest.mark.parametrize(("shingle_words", "radius"), [(3, 2), (5, 3)])
def test_groups_match_brute_force_for_edge_cases_and_near_duplicates(
    spark, as_if_large, shingle_words, radius
):
    rows = make_edge_case_docs() + [
        make_doc(doc_id, f"{generate_text(7, 300)} {generate_text(doc_id, doc_id % 5)}")
        for doc_id in range(40)
    ]
    actual = rows_of(
        group_by_simhash(
            add_conflicting_columns(create_docs_df(spark, rows)), shingle_words, radius
        )
    )
    actual_unsigned = [
        (doc_id, simhash % 2**64, min_id) for doc_id, simhash, min_id in actual
    ]
    assert_rows_equal(actual_unsigned, expected_groups(rows, shingle_words, radius))


def test_deduplication_keeps_one_complete_row_per_group(spark):
    docs_df = add_conflicting_columns(create_docs_df(spark, make_edge_case_docs()))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and set(
        rows := rows_of(deduplicated_df)
    ) < set(rows_of(docs_df))
    expected_ids = (9000, *range(9003, 9010), 9100, 9100, None, -(2**63))
    assert_rows_equal([row[:1] for row in rows], [(doc_id,) for doc_id in expected_ids])


def test_simhash_near_duplicates_query_matches_brute_force(spark, data_dir):
    expected = [
        (doc_id, f"{simhash:016x}", min_id)
        for doc_id, simhash, min_id in expected_groups(read_rows(data_dir, "documents"))
    ]
    assert_rows_equal(queries.simhash_near_duplicates(spark, data_dir), expected)
