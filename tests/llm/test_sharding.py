"""Test that shards are balanced, slots are contiguous and few edges cross shards."""

import random
from collections import defaultdict
from zlib import crc32

from tests.compare import assert_rows_equal
from tests.llm.samples import (
    add_conflicting_columns,
    make_doc,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
)
from tests.samples import read_rows
from tripmill.llm import queries
from tripmill.llm.sharding import (
    assign_shards,
    find_duplicate_edges,
    build_document_manifest,
    write_shards,
)


def check_shard_loads(rows: list, shards: int) -> list[int]:
    rows_by_shard = [
        [row for row in rows if row.shard == shard] for shard in range(shards)
    ]
    assert sum(map(len, rows_by_shard)) == len(rows)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard
    )
    loads = [sum(row.size for row in shard_rows) for shard_rows in rows_by_shard]
    assert max(loads) <= 1.01 * sum(loads) / shards + max(row.size for row in rows)
    return loads


def test_assigns_and_writes_all_edge_case_rows(spark, as_if_large, target):
    docs_df = add_conflicting_columns(create_docs_df(spark, make_edge_case_docs()))
    manifest_df = add_conflicting_columns(build_document_manifest(docs_df))
    assignments_df = assign_shards(manifest_df, find_duplicate_edges(manifest_df), 3)
    check_shard_loads(assignments_df.collect(), 3)
    write_shards(docs_df, assignments_df, target)
    assert_rows_equal(
        spark.read.parquet(target).select("doc_id", "text"),
        docs_df.select("doc_id", "text"),
    )


def test_splits_only_oversized_duplicate_group_to_balance_shards(spark):
    seeds = [0 if i % 3 == 0 else 1 + i // 9 if i < 700 else i for i in range(3000)]
    manifest_df = build_document_manifest(
        create_docs_df(
            spark,
            [
                make_doc(doc_id, generate_text(seed, 20))
                for doc_id, seed in enumerate(seeds)
            ],
        )
    )
    rows = assign_shards(manifest_df, find_duplicate_edges(manifest_df), 8).collect()
    loads = check_shard_loads(rows, 8)
    assert min(loads) > 0.97 * max(loads)
    assert (
        len({(seeds[row.doc_id], row.shard) for row in rows if seeds[row.doc_id]})
        == len(set(seeds)) - 1
    )


def test_label_propagation_keeps_edge_cut_low_when_every_document_has_edges(spark):
    rng = random.Random(0)
    edges = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(1000)
        for _ in range(4)
    ]
    edges_df = spark.createDataFrame(
        [*edges, (1, None), (1, 5000)], "one long, other long"
    )
    rows = assign_shards(
        spark.range(1000).selectExpr("id AS doc_id", "10 + id % 7 AS size"), edges_df, 4
    ).collect()
    loads = check_shard_loads(rows, 4)
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    assert min(loads) > 0.94 * max(loads)
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges
    ) < 0.2 * len(edges)


def test_balanced_shards_query_colocates_duplicates(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_rows(data_dir, "documents")
    }
    rows = queries.balanced_shards(spark, data_dir).collect()
    expected = [
        (doc_id, len(text) + 16, crc32(text), "bytes") for doc_id, text in texts.items()
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    loads = check_shard_loads(rows, queries.SHARDS)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert min(loads) > 0.9 * max(loads)
    assert all(len(shards) == 1 for shards in shards_by_text.values())
