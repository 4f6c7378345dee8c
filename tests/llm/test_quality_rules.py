"""Test quality rules: counts against Python and SQL references, and each rule on a text that violates it."""

import random
from collections import Counter

from tests.compare import assert_rows_equal
from tests.llm.samples import (
    add_conflicting_columns,
    run_corpus_sql,
    make_doc,
    create_docs_df,
    make_edge_case_docs,
    split_words,
)
from tripmill.llm import queries
from tripmill.llm.quality_rules import QualityRule, apply_quality_rules

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LINES = [f"the word{number} of line{number} ends{number}" for number in range(10)]


def counted(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "b ",
        "A",
        "\n",
        "\n",
        "\r\n",
        " ",
        "#|",
        "😀",
        "\u00a0",
    ]
    rows = make_edge_case_docs() + [
        make_doc(i, "".join(rng.choices(fragments, k=i % 40))) for i in range(300)
    ]
    actual = apply_quality_rules(
        add_conflicting_columns(create_docs_df(spark, rows))
    ).select("doc_id", *COUNT_COLUMNS)
    assert_rows_equal(actual, [(row["doc_id"], *counted(row["text"])) for row in rows])


def test_each_rule_flags_only_its_own_violation(spark):
    # Synthetic texts, deliberately modified to violate the rules.
    clean = "\n".join(LINES)
    expected = {
        clean: [],
        clean + "#" * 5: [],
        clean + "#" * 6: ["symbols"],
        clean.removeprefix("the"): ["too_short"],
        f"{clean} {' '.join(LINES)}": ["repeated_words"],
        clean + "g" * 500: ["word_length"],
        clean + "!" * 20: ["exclamations"],
        clean.replace("the", "teh").replace("of", "fo"): ["stop_words"],
        clean.replace("\n", "\nmenu\nhome\n"): ["repeated_lines"],
        "\n".join(f"- {line}" for line in LINES): ["bullet_lines"],
        clean.replace("\n", "… \n"): ["ellipsis_lines"],
    }
    result = apply_quality_rules(
        create_docs_df(spark, [make_doc(0, text) for text in expected])
    )
    assert_rows_equal(
        result.select("text", "broken_rules", "kept"),
        [(*pair, not pair[1]) for pair in expected.items()],
    )


def test_custom_rules_replace_all_but_base_rules(spark):
    rows = [
        make_doc(0, "\n".join(LINES)),
        make_doc(1, "# ".join(LINES)),
        make_doc(2, None),
    ]
    result = apply_quality_rules(
        create_docs_df(spark, rows), [QualityRule("one_line", "n_lines", most=1)]
    )
    expected = [(0, False, False), (1, False, True), (2, True, False)]
    assert_rows_equal(result.select("doc_id", "base_failed", "kept"), expected)


def test_filtering_result_does_not_shuffle_or_recompute_counts(spark, data_dir, capsys):
    apply_quality_rules(spark.read.parquet(f"{data_dir}/documents.parquet")).filter(
        "kept AND n_words > 60"
    ).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("sort_array") == 1


def test_quality_rules_query_matches_sql(spark, data_dir):
    actual = queries.quality_rules(spark, data_dir).drop("kept", "broken_rules")
    assert_rows_equal(actual, run_corpus_sql(queries.TEXT_COUNTS_SQL, data_dir))
