"""Test each pipeline stage, every query on empty tables, and the CLI."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    add_conflicting_columns,
    make_doc,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
)
from tripmill.llm import cli
from tripmill.workspace import stage


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    schemas = {
        "documents": DOCUMENT_SCHEMA,
        "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
        "embeddings": pa.schema(
            {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
        ),
    }
    for name, schema in schemas.items():
        pq.write_table(schema.empty_table(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_transforms_edge_case_rows_with_conflicting_columns(spark):
    clean_rows = [
        make_doc(i, generate_text(i + 50, 900, lang), lang, f"s{i % 4}")
        for i, lang in enumerate(list(SYLLABLES) * 20)
    ]
    # The password is a dummy test value.
    dirty_rows = [
        make_doc(100, clean_rows[0]["text"].upper()),
        make_doc(101, f"{generate_text(9)} password=k3Jd8sPq2"),
    ]
    dirty_rows.append(make_doc(102, "Привет мир", lang=None))
    docs = add_conflicting_columns(
        create_docs_df(spark, clean_rows + dirty_rows + make_edge_case_docs())
    )
    results = [docs]
    for _, transform in corpus_pipeline.STAGES:
        results.append(stage(transform(spark, results[-1], "unused")))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    filtered, deduped, redacted, mixed, packed = (
        result.collect() for result in results[1:]
    )
    assert {*range(60), 100, 101} < {row.doc_id for row in filtered}
    assert not any(row.doc_id in (102, 9000) for row in filtered)
    assert {*range(60), 101} < {row.doc_id for row in deduped}
    assert not any(row.doc_id in (100, 9101) for row in deduped)
    [changed] = set(redacted) - set(deduped)
    assert len(redacted) == len(deduped) == len({row.text for row in deduped})
    assert (changed.text, changed.n_chars) == (
        f"{generate_text(9)} password=[REDACTED]",
        len(changed.text),
    )
    assert (
        set(mixed) <= set(redacted)
        and max(Counter(mixed).values()) == 2
        and mixed[0].score == "extra"
    )
    assert Counter(row.doc_id for row in packed if row.start == 0) == Counter(
        row.doc_id for row in mixed
    )


@pytest.mark.parametrize(
    "query",
    [*cli.QUERIES.values(), corpus_pipeline.run],
    ids=lambda query: query.__name__,
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_cli_writes_query_output(spark, data_root, target):
    cli.main(["quality_rules", f"{data_root}/sf0.001", "--output", target])
    assert (
        spark.read.parquet(target).count()
        == spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").count()
    )
