"""Test the physical plans of the corpus operators: how often the text column is shuffled, and where Python runs."""

import pytest
from pyspark.sql import DataFrame

from tests.llm.samples import make_doc, create_docs_df, generate_text
from tripmill.llm.mixing import (
    CONSTANT_SCHEDULE,
    assign_weights_round_robin,
    mix_sources,
)
from tripmill.llm.secret_scan import redact_secrets, scan_secrets
from tripmill.llm.simhash import drop_near_duplicates
from tripmill.workspace import stage


def mix_evenly(docs: DataFrame) -> DataFrame:
    return mix_sources(docs, assign_weights_round_robin(docs, [(1, CONSTANT_SCHEDULE)]))


def hide_secrets(docs: DataFrame) -> DataFrame:
    return redact_secrets(scan_secrets(docs))


@pytest.mark.parametrize(
    ("operator", "shuffles"),
    [(drop_near_duplicates, 1), (hide_secrets, 1), (mix_evenly, 2)],
)
def test_text_column_is_shuffled_minimally_and_only_if_selected(
    spark, as_if_large, capsys, operator, shuffles
):
    def count_text_shuffles(df: DataFrame) -> int:
        df.explain("formatted")
        nodes = capsys.readouterr().out.split("\n\n")
        return sum(
            ") Exchange" in node and "text#" in node.partition("Arguments")[0]
            for node in nodes
        )

    result = operator(
        stage(create_docs_df(spark, [make_doc(i, generate_text(i)) for i in range(5)]))
    )
    assert (count_text_shuffles(result), count_text_shuffles(result.drop("text"))) == (
        shuffles,
        0,
    )
