"""Test running totals, connected components and column helpers against pure-Python references."""

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, lit, trim

from tests.compare import assert_rows_equal, rows_of
from tests.llm.brute_force import min_node_by_component
from tests.llm.samples import add_conflicting_columns, make_doc, create_docs_df
from tripmill.llm.columns import apply_preserving_columns
from tripmill.llm.components import connected_components
from tripmill.llm.queues import Queue


def test_running_totals_span_buckets_and_treat_null_as_a_group(spark, as_if_large):
    df = spark.range(300).selectExpr(
        "id", "xxhash64(id) AS lot", "if(id % 3 = 0, 'few', NULL) AS kind"
    )
    actual = rows_of(
        Queue.by_lot(spark, col("lot"), ["kind"]).with_sum_ahead(df, "ahead", col("id"))
    )
    assert len(actual) == 300
    for kind in ("few", None):
        ids, _, _, totals = zip(
            *sorted((row for row in actual if row[2] == kind), key=lambda row: row[1]),
            strict=True
        )
        assert list(totals) == list(accumulate(ids[:-1], initial=0))


@pytest.mark.parametrize("size", [0, 60])
def test_connected_components_of_chain_star_and_random_graphs_across_partitions(
    spark, as_if_large, size
):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(-size, 0), size)),
        *((500, 400 + leaf) for leaf in range(size)),
    ]
    edges += [(rng.randrange(100), rng.randrange(100, 200)) for _ in range(size)]
    actual = connected_components(
        spark.createDataFrame([*edges, *edges, (7, 7), (None, 8)], "a long, b long")
    )
    assert_rows_equal(
        actual,
        list(
            min_node_by_component(
                {node for edge in edges for node in edge}, edges
            ).items()
        ),
    )


def test_transform_preserves_other_columns_and_updates_n_chars(spark):
    docs = add_conflicting_columns(
        create_docs_df(
            spark,
            [
                make_doc(1, " a "),
                {**make_doc(2, "b"), "n_chars": None},
                make_doc(None, None),
            ],
        )
    )
    result = apply_preserving_columns(
        docs, lambda df: df.withColumns({"text": trim("text"), "score": lit(0)})
    )
    assert result.columns == docs.columns
    expected = [
        (1, "a", 1, "extra"),
        (2, "b", None, "extra"),
        (None, None, None, "extra"),
    ]
    assert_rows_equal(result.select("doc_id", "text", "n_chars", "score"), expected)
