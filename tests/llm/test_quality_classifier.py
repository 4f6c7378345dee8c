"""Test the factorisation machine against the explicit pairwise sum and on held-out labels."""

from itertools import combinations

import numpy as np
import pytest

from tests.compare import rows_of
from tests.llm.samples import (
    add_conflicting_columns,
    make_doc,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
)
from tests.samples import read_rows
from tripmill.llm import queries
from tripmill.llm.quality_classifier import (
    FactorisationMachine,
    fit_quality_model,
    score_quality,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_linear_time_logit_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    unused = np.zeros(0)
    model = FactorisationMachine(
        (), unused, unused, np.ones(1), rng.normal(size=30), rng.normal(size=(30, 4))
    )
    features = list(zip(rng.integers(30, size=12), rng.normal(size=12), strict=True))
    linear_term = sum(model.weights[index] * value for index, value in features)
    pairwise_term = sum(
        model.factors[i] @ model.factors[j] * x * y
        for (i, x), (j, y) in combinations(features, 2)
    )
    assert model.logit(*map(np.array, zip(*features, strict=True))) == pytest.approx(
        1 + linear_term + pairwise_term
    )


def test_learns_nonlinear_interaction_between_text_and_metadata(spark):
    rows = [
        make_doc(
            i,
            generate_text(i).upper() if i % 2 else generate_text(i),
            source=str(i // 2 % 2),
        )
        for i in range(400)
    ]
    labels = [(i, i % 2 ^ i // 2 % 2) for i in range(400)]
    docs = create_docs_df(spark, rows)
    model = fit_quality_model(
        docs,
        spark.createDataFrame(labels[:300], LABELS_SCHEMA),
        metadata=["source"],
        sample_size=200,
    )
    assert (
        sorted(rows_of(score_quality(docs, model).select("doc_id", "predicted")))[300:]
        == labels[300:]
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(9000, 0), (9007, 1), (9100, 1), (9100, 0), (9001, None), (None, 1), (7, 1)]],
)
def test_handles_edge_case_rows_and_labels(spark, labels):
    docs = add_conflicting_columns(create_docs_df(spark, make_edge_case_docs()))
    model = fit_quality_model(
        docs, add_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    actual = rows_of(score_quality(docs, model).select("text", "score", "predicted"))
    assert len(actual) == len(make_edge_case_docs())
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, score, predicted in actual
    )
    assert len({(text or "", score) for text, score, _ in actual}) == len(
        {text or "" for text, _, _ in actual}
    )
    assert labels or {score for _, score, _ in actual} == {0.5}


def test_quality_scores_query_separates_classes_on_held_out_documents(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")
    }
    held_out = queries.quality_scores(spark, data_dir).where("held_out").toPandas()
    positive_rate_by_label = held_out.groupby(
        held_out.doc_id.map(true_labels)
    ).predicted.mean()
    assert positive_rate_by_label[0] < 0.1 and positive_rate_by_label[1] > 0.97
