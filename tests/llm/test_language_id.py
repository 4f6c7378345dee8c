"""Test language identification accuracy and calibration on held-out texts."""

import numpy as np
import pytest

from tests.compare import rows_of
from tests.llm.samples import (
    SYLLABLES,
    add_conflicting_columns,
    make_doc,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
)
from tests.samples import read_rows
from tripmill.llm import queries
from tripmill.llm.language_id import (
    fit_language_identifier,
    identify_languages,
    subword_buckets,
)

MOSTLY_ENGLISH = [
    make_doc(doc_id, generate_text(doc_id, 30, lang), lang)
    for doc_id, lang in enumerate(["en"] * 900 + ["de", "fr"] * 20)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_identifier(
        add_conflicting_columns(
            create_docs_df(spark, MOSTLY_ENGLISH + make_edge_case_docs())
        ),
        sample_size=60,
    )


def verdicts(spark, model, texts: list) -> list[tuple]:
    predictions_df = identify_languages(
        create_docs_df(
            spark, [make_doc(*pair, lang=None) for pair in enumerate(texts)]
        ),
        model,
    )
    return rows_of(
        predictions_df.orderBy("doc_id").select("lang_pred", "score", "rejected")
    )


def test_subwords_respect_word_boundaries_and_ignore_case_digits_and_punctuation():
    per_word_buckets = np.concatenate(
        [subword_buckets("été".encode()), subword_buckets(b"a")]
    )
    assert sorted(subword_buckets("ÉTÉ, 42\nA!".encode())) == sorted(per_word_buckets)


def test_model_trained_on_small_sample_identifies_rare_languages(spark, model):
    languages = list(SYLLABLES) * 20
    actual = verdicts(
        spark,
        model,
        [generate_text(5000 + seed, 20, lang) for seed, lang in enumerate(languages)],
    )
    assert [(lang, rejected) for lang, _, rejected in actual] == [
        (lang, False) for lang in languages
    ]


def test_prediction_uses_full_text_and_rejects_unknown_scripts(spark, model):
    german_after_english = f"{generate_text(1, 2000)} {generate_text(1, 20_000, 'de')}"
    mixed_pred, cyrillic_pred = verdicts(
        spark, model, [german_after_english, "Это совсем другой язык " * 9]
    )
    assert mixed_pred[::2] == ("de", False)
    assert cyrillic_pred[0] in SYLLABLES and cyrillic_pred[2]


def test_every_edge_case_row_gets_a_prediction(spark, model):
    actual = identify_languages(
        add_conflicting_columns(create_docs_df(spark, make_edge_case_docs())), model
    ).collect()
    assert len(actual) == len(make_edge_case_docs()) and all(
        0 <= row.score <= 1 and row.key == "extra" for row in actual
    )
    for row in actual:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0, False)), ("de", ("de", 1.0, False))]
)
def test_model_with_at_most_one_language_accepts_any_text_with_letters(
    spark, lang, expected
):
    degenerate_model = fit_language_identifier(
        create_docs_df(spark, [make_doc(1, "a", lang)] * 7 + [make_doc(2, "42", "fr")])
    )
    assert verdicts(spark, degenerate_model, ["b", None]) == [
        expected,
        ("und", 0.0, True),
    ]


def test_language_id_query_is_accurate_and_calibrated_on_held_out_documents(
    spark, data_dir
):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(data_dir, "documents")
    }
    predictions = queries.language_id(spark, data_dir).toPandas()
    held_out = predictions[predictions.held_out]
    accuracy = (held_out.lang_pred == held_out.doc_id.map(true_labels)).mean()
    assert len(predictions) == len(true_labels) and accuracy > 0.98
    assert (
        held_out.score.mean() == pytest.approx(accuracy, abs=0.03)
        and held_out.rejected.mean() < 0.01
    )
