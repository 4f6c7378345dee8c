"""Test the secret scan against Python's regular expressions. All credentials here are fake test data."""

import random
import re
from hashlib import sha256

from tests.compare import assert_rows_equal, rows_of
from tests.llm.samples import (
    add_conflicting_columns,
    make_doc,
    create_docs_df,
    make_edge_case_docs,
)
from tests.samples import read_rows
from tripmill.llm import queries
from tripmill.llm.secret_scan import redact_secrets, scan_secrets

BASE_KINDS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
HEX_SECRET = "0123456789abcdef01234567"
RANDOM_SECRET = "Zq7Lm2Xw9Rt4Yp6Ks8Vn3Hj5Gu1WoQiT"


def expected_base_spans(text: str | None) -> list[tuple]:
    spans = [
        (match.start(), kind, match.end())
        for kind, pattern, group, min_length in BASE_KINDS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def test_base_spans_match_regex_for_overlapping_edge_case_and_dense_inputs(
    spark, as_if_large
):
    rng = random.Random(0)
    parts = [
        "token",
        "API_Key",
        "paſſword",
        "passwd",
        "=",
        " : ",
        '"',
        "abcde",
        "😀é",
        "\n",
    ]
    parts += ["AKIA", "Z" * 15, HEX_SECRET, HEX_SECRET[1:]]
    rows = [
        make_doc(doc_id, "".join(rng.choices(parts, k=30))) for doc_id in range(150)
    ]
    rows += [
        *make_edge_case_docs(),
        *rows[:3],
        make_doc(0, "token=token : abcdefgh"),
        make_doc(None, f"é {HEX_SECRET} " * 5000, source=None),
    ]
    actual = (
        scan_secrets(add_conflicting_columns(create_docs_df(spark, rows)))
        .select("doc_id", "text", "secrets")
        .collect()
    )
    assert_rows_equal(
        [row[:2] for row in actual], [(row["doc_id"], row["text"]) for row in rows]
    )
    for _, text, secrets in actual:
        assert [
            (span.start, span.kind, span.end) for span in secrets if span.base
        ] == expected_base_spans(text)


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    rows = [
        make_doc(
            doc_id, f"token={HEX_SECRET} {RANDOM_SECRET}", source=f"owner {doc_id % 3}"
        )
        for doc_id in range(5)
    ]
    rows += [
        make_doc(
            doc_id,
            f"secret=k3Jd8sPq2 {RANDOM_SECRET[::-1]} ghp_{RANDOM_SECRET[:20]}",
            source=None,
        )
        for doc_id in range(5, 50)
    ]
    rows += [make_doc(50, "password = changeme1")] * 9
    actual = {
        row.doc_id: [
            (span.kind, span.owners, span.repositories, span.verdict)
            for span in row.secrets
        ]
        for row in scan_secrets(create_docs_df(spark, rows)).collect()
    }
    assert actual[0] == [("assign", 3, 5, "example"), ("hex", 3, 5, "example")]
    assert actual[5] == [
        (kind, 1, 45, "live") for kind in ("assign", "random", "vendor")
    ]
    assert actual[50] == [("assign", 1, 1, "weak")]


def test_redaction_replaces_only_secret_values_and_skips_examples(spark):
    expected = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        HEX_SECRET: "#",
        f'\ufeff😀 token = "{HEX_SECRET}"\ufeff é {HEX_SECRET}\ufeffend': '\ufeff😀 token = "#"\ufeff é #\ufeffend',
        f"secret: x{HEX_SECRET}x{HEX_SECRET}y z": "secret: # z",
        "token=tutorial1": "token=tutorial1",
    }
    rows = [make_doc(0, text) for text in expected] + [
        make_doc(doc_id, "token=tutorial1", source=str(doc_id))
        for doc_id in range(1, 5)
    ]
    redacted_df = redact_secrets(
        scan_secrets(create_docs_df(spark, rows).selectExpr("*", "text AS before")), "#"
    )
    assert dict(rows_of(redacted_df.select("before", "text"))) == expected


def test_secret_scan_query_matches_regex(spark, data_dir):
    expected = []
    for row in read_rows(data_dir, "documents"):
        spans = ",".join(
            f"{kind}:{start}:{end}"
            for start, kind, end in expected_base_spans(row["text"])
        )
        counts = (spans.count(kind) for kind, *_ in BASE_KINDS)
        expected.append(
            (row["doc_id"], *counts, sha256(spans.encode()).hexdigest(), spans)
        )
    assert_rows_equal(
        [row[:6] for row in rows_of(queries.secret_scan(spark, data_dir))], expected
    )
