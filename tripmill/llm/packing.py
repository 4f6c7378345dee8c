"""Pack documents into training sequences using shortest-pack-first histogram packing.

The packing plan (based on Krell et al., 2021) is computed from the length histogram alone and gives the number of
sequences for each pattern of lengths. Its size depends on the sequence length, not on the corpus. Spark then ranks
the pieces of each length and joins them to the slots that the patterns reserve for that length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tripmill.llm.queues import Queue
from tripmill.llm.tokenizing import ID_TYPE, default_tokenizer_path, tokenize_pieces
from tripmill.workspace import stage

SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 1

# The (piece length, number of pieces) pairs of a sequence, longest first.
PackingPattern = tuple[tuple[int, int], ...]

_PLACEMENTS_SCHEMA = "place_length long, first_rank long, end_rank long, repeats long, first_sequence long, first_offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Split documents with `tokenize_pieces` and assign each piece a `sequence_id` and an `offset` in that sequence.

    Sequence ids and offsets start at 0 and leave no gaps. Only documents longer than a sequence are split. A null
    or empty text yields only `end_id`. Duplicate rows and rows with a null id are packed like any other, and extra
    columns are ignored. Pieces of equal length are ranked by a hash, so the result is deterministic.
    """
    if sequence_tokens < 1:
        raise ValueError(f"a sequence holds at least one token, not {sequence_tokens}")
    spark = docs.sparkSession
    tokenized = tokenize_pieces(
        docs, tokenizer_path or default_tokenizer_path(), end_id, sequence_tokens
    )
    pieces = stage(
        tokenized.withColumn("lot", xxhash64("doc_id", "start", "ids")),
        compression="zstd",
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    placements = spark.createDataFrame(
        list(_iter_placements(plan_patterns(histogram, sequence_tokens))),
        _PLACEMENTS_SCHEMA,
    )

    ranked = Queue.by_lot(spark, col("lot"), ["length"]).with_sum_ahead(
        pieces, "rank", lit(1)
    )
    join_condition = expr(
        "length = place_length AND rank >= first_rank AND rank < end_rank"
    )
    joined = ranked.join(broadcast(placements), join_condition)
    # Assign ranks round-robin so that adjacent ones, such as duplicates, go to different sequences where possible.
    n_sequences_sql = "((end_rank - first_rank) DIV repeats)"
    return joined.selectExpr(
        *tokenized.columns,
        f"first_sequence + (rank - first_rank) % {n_sequences_sql} AS sequence_id",
        f"first_offset + (rank - first_rank) DIV {n_sequences_sql} * length AS offset",
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, unpadded `tokens` count, and pieces' `doc_ids` and `offsets`.

    The ids are padded to `sequence_tokens` unless the token count is already a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), parts.alias("parts")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(
        ids,
        sequence_tokens * ID_TYPE.itemsize,
        lit(pad_id.to_bytes(ID_TYPE.itemsize, "little")),
    )
    return sequences.select(
        "sequence_id",
        when(bit_count("tokens") == 1, ids).otherwise(padded).alias("ids"),
        "tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def plan_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[PackingPattern, int]]:
    """Return (pattern, sequence count) pairs that hold exactly the pieces counted in `histogram`.

    Lengths are placed longest first, always into the shortest packs, and new packs are created only when none has
    room. Each length adds at most two patterns, so there are at most twice as many patterns as lengths.
    """
    packs: list[tuple[int, PackingPattern, int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if packs and packs[0][0] + length <= capacity:
                used_tokens, pattern, count = heapq.heappop(packs)
                repeats, n_extended = 1, min(count, remaining)
                if n_extended < count:
                    heapq.heappush(packs, (used_tokens, pattern, count - n_extended))
            else:
                used_tokens, pattern, repeats = (
                    0,
                    (),
                    min(capacity // length, remaining),
                )
                n_extended = remaining // repeats
            heapq.heappush(
                packs,
                (
                    used_tokens + repeats * length,
                    _extend_pattern(pattern, length, repeats),
                    n_extended,
                ),
            )
            remaining -= repeats * n_extended
    return [(pattern, count) for _, pattern, count in sorted(packs, reverse=True)]


def _extend_pattern(
    pattern: PackingPattern, length: int, repeats: int
) -> PackingPattern:
    if pattern and pattern[-1][0] == length:
        return (*pattern[:-1], (length, pattern[-1][1] + repeats))
    return (*pattern, (length, repeats))


def _iter_placements(
    patterns: list[tuple[PackingPattern, int]],
) -> Iterator[tuple[int, ...]]:
    """Yield one row per length in each pattern, mapping a range of ranks to its sequences and offsets.

    A pattern of capacity c has fewer than sqrt(2c) distinct lengths: at most 262,144 rows for c = 2,048.
    """
    next_rank, first_sequence = Counter(), 0
    for pattern, count in patterns:
        offset = 0
        for length, repeats in pattern:
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, repeats, first_sequence, offset
            next_rank[length] += count * repeats
            offset += length * repeats
        first_sequence += count
