"""Tokenize whole documents and split the token ids into chunks that fit a training sequence."""

import json
import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tripmill.llm.columns import text_or_empty
from tripmill.llm.tasks import to_binary_array, split_into_blocks, get_bytes_and_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
# The pre-tokenization regex that byte-level tokenizers apply before BPE merges.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
# Bytes of text that a task tokenizes at a time.
_BLOCK_BYTES = 4 << 20
# tiktoken's regex engine fails on runs of about a million characters.
_MAX_RANKED_WORD_LENGTH = 500_000
# Delimits words that are encoded in one call. No word can contain it, since pre-tokenization would split it.
_SEPARATOR = "\0 "

_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_ENDS_LETTERS = ~_IS_LETTER & (np.arange(256) < 128)
# The last one or two UTF-8 bytes of each whitespace character. U+3000 is the highest such code point.
_SPACE_ENDINGS = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x3001)
    if chr(code).isspace()
]

Encoder = Callable[[pa.Array], pa.LargeListArray]


def default_tokenizer_path() -> str:
    """Return the default tokenizer's path in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each row, append `end_id` and split the ids into chunks of `max_tokens`; the last may be shorter.

    Each chunk has `doc_id`, `start`, `length`, `doc_tokens` and `ids` (packed as little-endian uint32).
    The tokenizer file is read once and broadcast. Special token strings are encoded as ordinary text.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    tokenize_partition = partial(
        _tokenize_batches, definition=definition, end_id=end_id, max_tokens=max_tokens
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def load_encoder(definition: str) -> Encoder:
    """Build a function that encodes UTF-8 texts to token ids, given a `tokenizers` JSON definition.

    Plain byte-level BPE never merges across word boundaries, so each distinct word in the texts is encoded only
    once. This fast path uses tiktoken, which produces the same ids in under a third of the time.
    """
    ranks = _get_merge_ranks(json.loads(definition))
    if ranks is None:
        return _load_generic_encoder(definition)
    separator_id = max(ranks.values()) + 1
    bpe = tiktoken.Encoding(
        "bpe",
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={_SEPARATOR: separator_id},
    )

    def encode_words(words: pa.Array) -> pa.LargeListArray:
        is_long = pc.binary_length(words).to_numpy() > _MAX_RANKED_WORD_LENGTH
        if is_long.any():
            parts = [
                encode_words(words.filter(~is_long)),
                _load_generic_encoder(definition)(words.filter(is_long)),
            ]
            return pa.concat_arrays(parts).take(
                np.argsort(np.argsort(is_long, kind="stable"))
            )
        delimited_bytes, _ = get_bytes_and_offsets(
            pc.binary_join_element_wise(
                words.cast(pa.binary()), b"", _SEPARATOR.encode()
            )
        )
        ids = bpe.encode_to_numpy(
            str(delimited_bytes, errors="replace"), allowed_special="all"
        )
        word_ends = np.flatnonzero(ids == separator_id)
        return pa.LargeListArray.from_arrays(
            np.append(0, word_ends - np.arange(len(word_ends))),
            ids[ids != separator_id],
        )

    def encode(texts: pa.Array) -> pa.LargeListArray:
        words, first_word_indices = _pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        ids = encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.LargeListArray.from_arrays(
            ids.offsets.take(first_word_indices), ids.values
        )

    return encode


def _load_generic_encoder(definition: str) -> Encoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: bytes) -> np.ndarray:
        return np.array(
            tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids,
            np.uint32,
        )

    return lambda texts: pa.array(
        [encode_text(text.as_py()) for text in texts], pa.large_list(pa.uint32())
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split the texts into words, returning the words and the index of each text's first word.

    Splits only where `BYTE_LEVEL_PATTERN` is guaranteed to: between an ASCII letter and an ASCII non-letter,
    and before a space or newline that is not preceded by whitespace.
    """
    data, text_offsets = get_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _IS_LETTER[data[:-1]] & _ENDS_LETTERS[data[1:]]
    space_indices = np.flatnonzero(
        ((data == ord(" ")) | (data == ord("\n"))) & ~is_boundary[:-1]
    )
    prev_byte, second_prev_byte = (
        data.take(space_indices - lag, mode="clip").astype(int) for lag in (1, 2)
    )
    is_boundary[space_indices] = ~np.isin(
        np.where(prev_byte < 128, prev_byte, second_prev_byte << 8 | prev_byte),
        _SPACE_ENDINGS,
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, word_offsets), word_offsets.searchsorted(text_offsets)


def _get_merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless the tokenizer is a plain byte-level BPE with ids in merge order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_plain_bpe = (
        model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and definition["normalizer"] is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and all(token["special"] for token in definition["added_tokens"])
    )
    if not is_plain_bpe:
        return None
    # Visible Latin-1 characters represent their own byte; the other bytes map to code points starting at 256.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    to_latin1 = dict(enumerate(remapped_bytes, start=256))
    byte_tokens = [token for token in model["vocab"] if len(token) == 1]
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    if len(byte_tokens) != 256 or ids != sorted(set(ids)):
        return None
    return {
        token.translate(to_latin1).encode("latin-1"): model["vocab"][token]
        for token in byte_tokens + merged_tokens
    }


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    end_id: int,
    max_tokens: int,
) -> Iterator[pa.RecordBatch]:
    encode = None
    for block in split_into_blocks(batches, _BLOCK_BYTES):
        encode = encode or load_encoder(definition.value)
        encoded = encode(block["text"])
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
        doc_tokens = np.diff(offsets) + 1
        row_indices = np.repeat(np.arange(len(block)), -(-doc_tokens // max_tokens))
        starts = (
            np.arange(len(row_indices)) - row_indices.searchsorted(row_indices)
        ) * max_tokens
        lengths = np.minimum(doc_tokens[row_indices] - starts, max_tokens)
        chunks = to_binary_array(
            ids.astype(ID_TYPE), np.append(0, lengths.cumsum())
        ).cast(pa.binary())
        yield pa.record_batch(
            [
                block["doc_id"].take(row_indices),
                starts,
                lengths,
                doc_tokens[row_indices],
                chunks,
            ],
            schema=_PIECES_SCHEMA,
        )
