"""Test sequence packing: token ids round-trip exactly, and plans cover every chunk with little padding."""

from collections import Counter
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal, rows_of
from tests.llm.samples import (
    add_conflicting_columns,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
)
from tests.samples import read_rows
from tripmill.llm import queries
from tripmill.llm.packing import assemble_sequences, pack_documents, plan_patterns
from tripmill.llm.tokenizing import default_tokenizer_path, load_encoder


def make_reference_encoder(path: str):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def make_batch_encoder(path: str):
    encode = load_encoder(Path(path).read_text(encoding="utf-8"))
    return lambda *texts: encode(
        pa.array(["left out", *texts], pa.binary()).slice(1)
    ).to_pylist()


@pytest.fixture(scope="module")
def encoders():
    return make_batch_encoder(default_tokenizer_path()), make_reference_encoder(
        default_tokenizer_path()
    )


def expected_pieces(rows: list[dict], encode, capacity: int) -> list[tuple]:
    chunk_rows = []
    for row in rows:
        ids = np.array([*encode(row["text"]), 1], "<u4")
        chunks = (
            (start, ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        )
        chunk_rows += [
            (row["doc_id"], start, len(chunk), len(ids), chunk.tobytes())
            for start, chunk in chunks
        ]
    return chunk_rows


@settings(deadline=None, max_examples=300, derandomize=True)
@given(st.lists(st.text() | st.text(" \n\t\0\u00a0's1al!é"), min_size=1))
def test_token_ids_match_tokenizers_library(encoders, texts):
    assert encoders[0](*texts) == [encoders[1](text) for text in texts]


def test_whitespace_runs_are_not_split(encoders):
    texts = [f"a{sep}{sep} {sep}\n{sep}  b{sep}\n" for sep in map(chr, range(0x3100))]
    assert encoders[0](*texts) == [encoders[1](text) for text in texts]


def test_invalid_utf8_is_tokenized_as_replacement_characters(encoders):
    # Synthetic text with invalid UTF-8 bytes.
    text = b"caf\xc3 au \xff\xfe\nlait\xe2\x80"
    assert encoders[0](text) == [encoders[1](text.decode(errors="replace"))]


def test_token_ids_match_for_long_texts_and_alternative_tokenizer(encoders):
    for text in (
        generate_text(0, 60_000).replace(" t", " \n t"),
        "b c" + " " * 1_100_000 + "a d",
    ):
        assert encoders[0](text) == [encoders[1](text)]
    alt_path = Path(default_tokenizer_path()).with_name("word_bpe_49k.json")
    assert make_batch_encoder(alt_path)("Some Text") == [
        make_reference_encoder(alt_path)("Some Text")
    ]


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)))
def test_plan_exactly_covers_length_histogram(histogram):
    patterns = plan_patterns(histogram, 64)
    packed_counts = Counter()
    for pattern, count in patterns:
        assert count > 0 and sum(length * repeats for length, repeats in pattern) <= 64
        packed_counts.update({length: repeats * count for length, repeats in pattern})
    assert packed_counts == histogram and len(patterns) <= 2 * len(histogram)


def test_plan_fills_shortest_pack_first_and_groups_short_chunks_in_new_packs():
    assert plan_patterns({8: 1, 6: 1, 2: 1}, 10) == [
        (((8, 1),), 1),
        (((6, 1), (2, 1)), 1),
    ]
    assert plan_patterns({3: 7}, 10) == [(((3, 3),), 2), (((3, 1),), 1)]


def test_edge_case_rows_round_trip_through_assembled_sequences(
    spark, as_if_large, encoders
):
    packed_df = pack_documents(
        add_conflicting_columns(create_docs_df(spark, make_edge_case_docs())),
        sequence_tokens=100,
    )
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 100).collect()
    }
    assert Counter(row[:5] for row in chunks) == Counter(
        expected_pieces(make_edge_case_docs(), encoders[1], 100)
    )
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in chunks
    )
    assert all(
        len(row.ids) == 4 * (row.tokens if row.tokens.bit_count() == 1 else 100)
        for row in sequences.values()
    )


def test_packed_sequences_query_matches_reference_with_little_padding(
    spark, data_dir, encoders
):
    actual = rows_of(queries.packed_sequences(spark, data_dir))
    seq_lengths = Counter()
    expected = expected_pieces(read_rows(data_dir, "documents"), encoders[1], 2048)
    assert_rows_equal(
        [row[:5] for row in actual],
        [(*chunk[:3], crc32(chunk[4]), chunk[3]) for chunk in expected],
    )
    for _, _, length, _, _, sequence_id, offset in sorted(
        actual, key=lambda row: row[5:]
    ):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    assert max(
        seq_lengths.values()
    ) <= 2048 and seq_lengths.total() > 0.99 * 2048 * len(seq_lengths)
