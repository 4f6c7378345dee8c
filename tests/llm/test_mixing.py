"""Test curriculum mixing: source targets against a pure-Python reference, and positions against the schedules."""

from collections import Counter
from itertools import cycle

import numpy as np
import pytest

from tests.compare import assert_rows_equal, rows_of
from tests.llm.samples import (
    add_conflicting_columns,
    run_corpus_sql,
    make_doc,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    split_words,
)
from tests.samples import read_rows
from tripmill.llm import queries
from tripmill.llm.mixing import assign_weights_round_robin, mix_sources

WEIGHTS_SCHEMA = "source string, weight double, schedule array<double>"


def expected_source_targets(rows: list[dict]) -> dict:
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(split_words(row["text"]))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((3, 1, 2))
        )
    )
    capped = {}
    while True:
        remaining_budget = 1.5 * sizes.total() - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        if not (
            newly_capped := {
                source: 2.0 * sizes[source]
                for source in targets
                if targets[source] > 2 * sizes[source]
            }
        ):
            return targets | capped
        capped |= newly_capped


def test_meets_targets_with_edge_case_rows_and_skewed_source(spark, as_if_large):
    rows = [
        make_doc(
            i, generate_text(i, 150), source="hot" if i % 4 else "é😀\uffee"[i % 3]
        )
        for i in range(400)
    ]
    rows += [*make_edge_case_docs(), make_doc(1, None, source="wordless")]
    docs = add_conflicting_columns(create_docs_df(spark, rows))
    mixed = mix_sources(
        docs, assign_weights_round_robin(docs, queries.SOURCE_CYCLE), keep_unread=True
    ).collect()
    assert_rows_equal(
        [row[:5] for row in mixed if not row.epoch], [row.values() for row in rows]
    )
    assert all(
        row.reads <= 2
        and (row.position is None) == (row.reads == 0)
        and row.key == "extra"
        for row in mixed
    )
    for source, target in expected_source_targets(rows).items():
        source_rows = [row for row in mixed if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert (
            abs(sum(row.size for row in source_rows if row.reads) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_positions_follow_schedules_regardless_of_partitioning(spark, configure):
    schedules = {
        "early": [2.0, 0.0, 0.0],
        "late": [0.0, 0.0, 1.0, 3.0],
        "twice": [1.0, 0.0, 1.0],
        None: [5.0, 5.0],
    }
    sources = [*schedules, "unlisted"]
    docs = create_docs_df(
        spark,
        [make_doc(i, "word", source=source) for source in sources for i in range(200)],
    )
    weights = spark.createDataFrame(
        [(source, 1.0, knots) for source, knots in schedules.items()], WEIGHTS_SCHEMA
    )
    mixed = rows_of(
        mix_sources(docs, weights, budget=1.2).select("position", "source", "doc_id")
    )
    assert len(mixed) == 1200 and [row[0] for row in mixed] == sorted(
        row[0] for row in mixed
    )
    grid = np.linspace(0, 1, 100_001)
    for source, knots in schedules.items():
        cum_weights = np.interp(grid, np.linspace(0, 1, len(knots)), knots).cumsum()
        cum_words = np.interp(
            [row[0] for row in mixed if row[1] == source],
            grid,
            300 * cum_weights / cum_weights[-1],
        )
        assert cum_words == pytest.approx(np.arange(300) + 0.5, abs=0.02)

    configure("spark.sql.shuffle.partitions", "9")
    rerun_df = mix_sources(docs.repartition(3), weights, budget=1.2)
    assert rows_of(rerun_df.select("position", "source", "doc_id")) == mixed


def test_oversized_budget_is_capped_at_max_epochs(spark):
    weights = spark.createDataFrame([("web", 0.1, [1.0, 1.0])], WEIGHTS_SCHEMA)
    mixed_df = mix_sources(
        create_docs_df(spark, [make_doc(1, "a b c")]), weights, budget=9, max_epochs=3
    )
    assert_rows_equal(
        mixed_df.select("epoch", "position"), [(0, 1 / 6), (1, 3 / 6), (2, 5 / 6)]
    )


@pytest.mark.parametrize(
    "faulty",
    [[(-1.0, [1.0, 1.0])], [(1.0, [0.0, 0.0])], [(1.0, None)], [(1.0, [1.0, 1.0])] * 2],
)
def test_rejects_invalid_weights(spark, faulty):
    with pytest.raises(ValueError, match="each source takes"):
        mix_sources(
            create_docs_df(spark, [make_doc(1, "a")]),
            spark.createDataFrame([("web", *row) for row in faulty], WEIGHTS_SCHEMA),
        )


def test_curriculum_mix_query_matches_expected_sizes_and_targets(spark, data_dir):
    rows = read_rows(data_dir, "documents")
    actual = queries.curriculum_mix(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in actual], run_corpus_sql(queries.SOURCE_SIZES_SQL, data_dir)
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in actual)
    source_by_doc_id = {row["doc_id"]: row["source"] for row in rows}
    for source, target in expected_source_targets(rows).items():
        source_rows = [row for row in actual if source_by_doc_id[row.doc_id] == source]
        assert source_rows[0].target == pytest.approx(target)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
