"""Rule-based quality filtering: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    greatest,
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tripmill.llm.columns import (
    WORD_PATTERN,
    bind_once,
    text_or_empty,
    with_struct_fields,
    extract_words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*+[-*•‣▪]\s"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*+$"
REPEAT_WINDOW = 3

# The most common function words in English, French, German and Spanish, one line per language.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be by this are at from have not or
    de la le et les des en un du une que pour est dans qui par au sur pas avec il ce ne
    der die und in den von zu das mit sich des auf für ist im dem nicht eine ein als auch
    de la que el en y los se las del un por con no una su para al es lo como más
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """A text passes if `count`, or its ratio to the count `per`, lies within the inclusive bounds."""

    name: str
    count: str
    per: str | None = None
    least: float = float("-inf")
    most: float = float("inf")

    def is_broken(self, counts: Column) -> Column:
        """Return whether the counts violate the rule. A zero denominator is treated as 1, so 0/0 counts as zero."""
        value = (
            counts[self.count] / greatest(counts[self.per], lit(1))
            if self.per
            else counts[self.count]
        )
        return ~value.between(self.least, self.most)


# These rules always apply, regardless of which additional rules are configured.
BASE_RULES = (
    QualityRule("too_short", "n_words", least=50),
    QualityRule("repeated_words", "n_repeat_words", "n_words", most=0.5),
)
RULES = (
    QualityRule("word_length", "word_chars", "n_words", least=2, most=12),
    QualityRule("symbols", "n_symbols", "n_words", most=0.1),
    QualityRule("exclamations", "n_exclamations", "n_words", most=0.25),
    QualityRule("stop_words", "n_stop_words", "n_words", least=0.05),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", most=0.4),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", most=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the `text_counts` fields, `broken_rules` (names of violated rules), `base_failed` and `kept` to each row.

    Rows are evaluated independently on their text alone, without a shuffle, so duplicates get the same result. A
    null or empty text has zero counts and fails. Thresholds are inclusive.
    """

    def evaluate_rules(counts: Column) -> Column:
        def find_violations(rule_set: Sequence[QualityRule]) -> Column:
            return array_compact(
                array(*(when(rule.is_broken(counts), rule.name) for rule in rule_set))
            )

        violations = find_violations([*BASE_RULES, *rules])
        return (
            counts.withField("base_failed", size(find_violations(BASE_RULES)) > 0)
            .withField("kept", size(violations) == 0)
            .withField("broken_rules", violations)
        )

    return with_struct_fields(
        docs, bind_once(text_counts(text_or_empty(), stop_words), evaluate_rules)
    )


def text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of the counts used by the rules, computed in O(n log n) time in the text length.

    Blank lines are ignored. Stop words match in both lower-case and capitalised form.
    """
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_ngrams(words),
            "n_exclamations": octet_length(text)
            - octet_length(replace(text, lit("!"))),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN))
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        extract_words(text),
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_counts(words, lines)
        ),
    )


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count the word positions covered by an n-gram that occurs more than once.

    Sorting makes equal n-grams adjacent, so each only needs to be compared with the next.
    """
    n_ngrams = size(words) - (REPEAT_WINDOW - 1)

    def build_ngram(start: Column) -> Column:
        phrase = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def get_word_positions(index: Column) -> Column:
            starts = (ngrams[index]["start"], ngrams[index + 1]["start"])
            return array(
                *(start + offset for start in starts for offset in range(REPEAT_WINDOW))
            )

        indexes = sequence(lit(0), n_ngrams - 2)
        duplicate_indexes = F.filter(
            indexes,
            lambda index: ngrams[index]["phrase"] == ngrams[index + 1]["phrase"],
        )
        return size(
            array_distinct(flatten(transform(duplicate_indexes, get_word_positions)))
        )

    sorted_ngrams = sort_array(transform(sequence(lit(0), n_ngrams - 1), build_ngram))
    return when(n_ngrams > 1, bind_once(sorted_ngrams, count_covered_words)).otherwise(
        0
    )
