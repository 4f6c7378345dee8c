"""Detect credentials in text, using owner and repository counts to distinguish them from copied examples.

Regex patterns find candidates, whose hashes are then counted across the corpus. A value shared by many unrelated
owners comes from a tutorial or a template, while a random-looking value with a single owner is likely to be
live. Only built-in functions are used, and intermediate tables store hashes, never the raw values.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    decode,
    encode,
    inline,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from tripmill.llm.columns import document_key, bind_once, unique_column_name
from tripmill.workspace import stage

EXAMPLE_OWNER_THRESHOLD = 3
EXAMPLE_REPOSITORY_THRESHOLD = 5
PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|changeme|placeholder|your|xxxx"
REDACTION_MARKER = "[REDACTED]"

_MIN_DISTINCT_CHARACTERS = 6


@dataclass(frozen=True)
class SecretPattern:
    """A regex for candidate secrets. Capture group `group` holds the value and must end where the match ends.

    A match is dropped if the value is shorter than `least` or does not match the `shape` regex. `base` patterns
    are reported regardless of verdict; the others are prone to false positives and are reported only if `live`.
    """

    name: str
    pattern: str
    group: int = 0
    least: int = 1
    shape: str = ""
    base: bool = True


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
    SecretPattern(
        "vendor",
        r"(?=[gxsA])(gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk_live_|AIza)[\w-]{16,}",
        base=False,
    ),
    SecretPattern(
        "random",
        r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}",
        shape=r"^(?=.*[a-z])(?=.*[A-Z])(\D*\d){3}",
        base=False,
    ),
)


def scan_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repository_col: str = "doc_id",
    rules: Sequence[SecretPattern] = SECRET_PATTERNS,
    owner_threshold: int = EXAMPLE_OWNER_THRESHOLD,
    repository_threshold: int = EXAMPLE_REPOSITORY_THRESHOLD,
) -> DataFrame:
    """Add a `secrets` array with each row's findings, sorted by `start` and then in the order of `rules`.

    A finding has the code point offsets `start`, `value_start` and `end` (exclusive), the pattern's name (`kind`)
    and `base` flag, the number of `owners` and `repositories` that share its value, and a `verdict`:

    - `example`: shared by at least `owner_threshold` owners and `repository_threshold` repositories;
    - `live`: below either threshold, and looks random;
    - `weak`: below either threshold, but looks like a word or a placeholder.

    Texts are scanned in full; null and empty texts have no findings. A null owner or repository counts as one
    distinct value. Duplicate rows get the same findings and are counted once.
    """
    candidates = stage(find_candidates(docs, owner_col, repository_col, rules))
    is_example = (col("owners") >= owner_threshold) & (
        col("repositories") >= repository_threshold
    )
    verdict = (
        when(is_example, "example").when(col("looks_live"), "live").otherwise("weak")
    )
    classified = candidates.join(
        stage(count_owners_and_repositories(candidates)), "value_hash"
    ).withColumn("verdict", verdict)
    finding = struct(
        "start",
        "rank",
        "kind",
        "base",
        "value_start",
        "end",
        "owners",
        "repositories",
        "verdict",
    )
    key_col = unique_column_name(docs, "key")
    findings = (
        classified.filter("base OR verdict = 'live'")
        .groupBy(col("document").alias(key_col))
        .agg(sort_array(collect_set(finding)).alias("secrets"))
    )
    joined = (
        docs.drop("secrets")
        .withColumn(key_col, document_key())
        .join(stage(findings), key_col, "left")
    )
    return joined.withColumn("secrets", coalesce("secrets", array())).drop(key_col)


def find_candidates(
    docs: DataFrame,
    owner_col: str,
    repository_col: str,
    rules: Sequence[SecretPattern] = SECRET_PATTERNS,
) -> DataFrame:
    """Return one row per leftmost, non-overlapping match of each rule, with the value replaced by its hash.

    Spark has no function that lists match offsets, so they are derived from a per-document running sum of the
    lengths of the matches and of the gaps between them.
    """
    text = col("text")
    matching_docs = docs.filter(
        reduce(operator.or_, (text.rlike(rule.pattern) for rule in rules))
    )
    matches = matching_docs.select(
        document_key().alias("document"),
        col(owner_col).alias("owner"),
        col(repository_col).alias("repository"),
        inline(
            concat(
                *(_find_matches(text, rule, rank) for rank, rule in enumerate(rules))
            )
        ),
    )
    match_window = Window.partitionBy(
        "document", "owner", "repository", "rank"
    ).orderBy("number")
    with_end_offsets = matches.distinct().withColumn(
        "end", F.sum(col("gap") + col("length")).over(match_window)
    )
    start_offsets = {
        "start": col("end") - col("length"),
        "value_start": col("end") - col("value_length"),
    }
    return (
        with_end_offsets.filter("passes")
        .withColumns(start_offsets)
        .drop("number", "gap", "length", "value_length", "passes")
    )


def count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Count the distinct `owners` and `repositories` for each `value_hash`."""
    occurrences = candidates.select("value_hash", "owner", "repository").distinct()
    by_owner = occurrences.groupBy("value_hash", "owner").count()
    return by_owner.groupBy("value_hash").agg(
        count("*").alias("owners"), F.sum("count").alias("repositories")
    )


def redact_secrets(
    scanned_docs: DataFrame, marker: str = REDACTION_MARKER
) -> DataFrame:
    """Replace each finding's value in `text` with `marker`, unless its verdict is `example`.

    Overlapping or adjacent values are merged into one marker. All other texts, including nulls, are unchanged.
    """
    to_redact = F.filter("secrets", lambda finding: finding["verdict"] != "example")
    redacted = array_join(
        _split_around_spans(col("text"), to_redact["value_start"], to_redact["end"]),
        marker,
    )
    return scanned_docs.withColumn(
        "text", when(size(to_redact) > 0, redacted).otherwise(col("text"))
    )


def _find_matches(text: Column, rule: SecretPattern, rank: int) -> Column:
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.group).alias("value"),
    )

    def build_match_struct(part: Column, index: Column) -> Column:
        value = part["value"]
        return struct(
            lit(rank).alias("rank"),
            lit(rule.name).alias("kind"),
            lit(rule.base).alias("base"),
            index.alias("number"),
            F.length(part["gap"]).alias("gap"),
            F.length(part["match"]).alias("length"),
            F.length(value).alias("value_length"),
            unhex(sha2(value, 256)).alias("value_hash"),
            ((F.length(value) >= rule.least) & value.rlike(rule.shape)).alias("passes"),
            _is_likely_secret(value).alias("looks_live"),
        )

    return transform(
        F.filter(parts, lambda part: part["match"].isNotNull()), build_match_struct
    )


def _is_likely_secret(value: Column) -> Column:
    has_enough_distinct_chars = (
        size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    return (
        value.rlike("[0-9]")
        & value.rlike("[A-Za-z]")
        & ~value.rlike(PLACEHOLDER_PATTERN)
        & has_enough_distinct_chars
    )


def _split_around_spans(text: Column, starts: Column, ends: Column) -> Column:
    """Return the substrings of `text` before, between and after the union of the given spans.

    With starts and ends sorted independently, there is a gap wherever a start is greater than the previous end.
    """
    zero = lit(0).cast("long")
    length = F.length(text).cast("long")
    bounds = arrays_zip(
        array_prepend(sort_array(ends), zero).alias("first"),
        array_append(sort_array(starts), length).alias("beyond"),
    )

    def filter_gaps(all_bounds: Column) -> Column:
        last_index = size(all_bounds) - 1
        return F.filter(
            all_bounds,
            lambda gap, index: (gap["first"] < gap["beyond"])
            | index.isin(0, last_index),
        )

    # UTF-32 allows constant-time indexing. Prepend a BOM so a substring's own leading U+FEFF is not read as one.
    def extract_substring(utf32: Column, gap: Column) -> Column:
        gap_bytes = substring(
            utf32,
            (4 * gap["first"] + 1).cast("int"),
            (4 * (gap["beyond"] - gap["first"])).cast("int"),
        )
        return decode(concat(lit("\ufeff".encode("utf-32-be")), gap_bytes), "UTF-32")

    gaps = bind_once(bounds, filter_gaps)
    return bind_once(
        encode(text, "UTF-32"),
        lambda utf32: transform(gaps, lambda gap: extract_substring(utf32, gap)),
    )
