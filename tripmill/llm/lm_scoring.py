"""Language model scoring of texts with a byte-level context mixer and a unigram baseline.

Both models tokenize a text into its words, with A to Z lower-cased, followed by one end token. Fitting and scoring
each take one pass over the texts. If the model has more contexts than are broadcast, scoring also shuffles the
texts once to join them with the counts of their rare contexts. Tokens are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    log10,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tripmill.llm.columns import text_or_empty
from tripmill.llm.context_counts import (
    ContextCounts,
    RareContexts,
    repartition_and_group,
    look_up_contexts,
    build_context_requests,
)
from tripmill.llm.context_mixing import (
    TABLE_BYTES,
    ContextMixer,
    GramCache,
    fit_context_mixer,
    extract_grams,
)
from tripmill.llm.tasks import split_into_blocks, serialize_table, deserialize_table
from tripmill.workspace import stage

SMOOTHING = 0.5
MAX_BROADCAST_TOKENS = 1_000_000

# Bytes of text per block. Scoring needs about fifty times the block size in memory, excluding its `GramCache`, and
# counting needs half as much.
_COUNTED_BYTES, _SCORED_BYTES = 4 << 20, 2 << 20
# A task flushes its partial counts once it holds this many keys.
_COUNTED_KEYS = 1_500_000
_ROWS_PER_BATCH = 65_536
_TOKEN_STATS_SCHEMA = "doc_id long, n_tokens long, n_known long, gain double, others array<long>, n_bytes long"
_SCORED_SCHEMA = f"{_TOKEN_STATS_SCHEMA}, bits double"
_PENDING_SCHEMA = f"{_TOKEN_STATS_SCHEMA}, block long, place long, texts binary, requests map<long, binary>"

# Keys in ascending order, and the count of each.
Counts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CorpusModel:
    """A fitted model: the vocabulary table (`token`, `count`), the context mixer and its rare contexts, if any."""

    vocabulary: DataFrame
    mixer: ContextMixer
    rare_contexts: RareContexts | None


def fit_corpus_model(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> CorpusModel:
    """Fit on the full text of every row, including duplicates. A null text contributes only the end token."""
    partial_counts = _select_texts(docs).mapInArrow(
        _count, "is_token boolean, key long, count long"
    )
    # Each task has already aggregated its counts, so repartition first to skip a redundant map-side aggregation.
    counts = stage(
        partial_counts.repartition("key")
        .groupBy("is_token", "key")
        .agg(F.sum("count").alias("count"))
    )
    grams = counts.filter("NOT is_token").selectExpr("key AS gram", "count")
    vocabulary = counts.filter("is_token").selectExpr("key AS token", "count")
    return CorpusModel(vocabulary, *fit_context_mixer(grams, table_bytes))


def score_texts(
    docs: DataFrame,
    model: CorpusModel,
    max_broadcast_tokens: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Score each text, returning one row per input row with its `doc_id` and:

    - `n_tokens`, of which `n_known` occur among the `train_tokens`;
    - `base_score`, the log10 probability of the tokens under the unigram model with additive `SMOOTHING`;
    - `score`, their log10 probability under the context mixer, also expressed as `bits_per_byte`.

    Counts of up to `max_broadcast_tokens` most frequent tokens are broadcast. The rest are looked up by a join, so
    the limit does not affect results. Texts are scored in full, null is treated as empty, and identical texts get
    the same score regardless of id. Other columns are ignored. A model fitted on no texts gives 8 bits per byte.
    """
    vocabulary = model.vocabulary
    total_tokens, vocab_size, common = _summarise_vocabulary(
        vocabulary, max_broadcast_tokens
    )
    schema, shards = (
        (_PENDING_SCHEMA, model.rare_contexts.shards)
        if model.mixer.has_rare
        else (_SCORED_SCHEMA, 0)
    )
    scored = _select_texts(docs).mapInArrow(
        partial(_score_batches, common=common, mixer=model.mixer, shards=shards), schema
    )
    doc_stats = stage(
        scored.withColumn(
            "row", struct("doc_id", xxhash64("others").alias("others_hash"))
        )
    )

    lookup_tokens = doc_stats.dropDuplicates(["row"]).select(
        "row", explode("others").alias("token")
    )
    rare_token_stats = (
        lookup_tokens.join(vocabulary, "token")
        .groupBy("row")
        .agg(
            count("*").alias("more_known"),
            F.sum(log10(1 + col("count") / SMOOTHING)).alias("more_gain"),
        )
    )
    if model.mixer.has_rare:
        doc_stats = _score_pending_blocks(
            doc_stats.drop("others"), model.mixer, model.rare_contexts
        )
    unknown_log_prob = math.log10(
        SMOOTHING / (total_tokens + SMOOTHING * (vocab_size + 1))
    )
    return (
        doc_stats.join(stage(rare_token_stats), "row", "left")
        .fillna(0, ["more_known", "more_gain"])
        .select(
            "doc_id",
            "n_tokens",
            (col("n_known") + col("more_known")).alias("n_known"),
            lit(total_tokens).cast("long").alias("train_tokens"),
            (col("n_tokens") * unknown_log_prob + col("gain") + col("more_gain")).alias(
                "base_score"
            ),
            (col("bits") * -math.log10(2)).alias("score"),
            (col("bits") / col("n_bytes")).alias("bits_per_byte"),
        )
    )


def _score_pending_blocks(
    pending: DataFrame, mixer: ContextMixer, rare_contexts: RareContexts
) -> DataFrame:
    """Cogroup each staged block with the counts of its rare contexts and compute `bits` for its texts."""
    # Each task gets its own copy of the empty cache.
    temp_cols = ["block", "place", "texts"]
    cache = GramCache()

    def score_block(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        texts = deserialize_table(block["texts"].drop_null()[0])["text"].to_pylist()
        bits = mixer.code_lengths(
            texts, rare=ContextCounts.of_answers(lookup_results), memo=cache
        )
        return block.drop_columns(temp_cols).append_column(
            "bits", pa.array(bits[block["place"].to_numpy()])
        )

    blocks = pending.drop("requests")
    lookup_results = look_up_contexts(pending, rare_contexts, "block")
    schema = blocks.drop(*temp_cols).withColumn("bits", lit(0.0)).schema
    return (
        repartition_and_group(blocks, "block")
        .cogroup(repartition_and_group(lookup_results, "block"))
        .applyInArrow(score_block, schema)
    )


def _summarise_vocabulary(
    vocabulary: DataFrame, max_tokens: int
) -> tuple[int, int, Broadcast]:
    """Return the token total, the vocabulary size, and broadcast hashes and counts of up to `max_tokens` top tokens."""
    frequency_buckets = vocabulary.groupBy(length(F.bin("count"))).agg(
        F.min("count"), count("*"), F.sum("count")
    )
    total_tokens = 0
    vocab_size = 0
    min_count = math.inf
    for _, bucket_min, bucket_size, occurrences in sorted(
        frequency_buckets.collect(), reverse=True
    ):
        total_tokens = total_tokens + occurrences
        vocab_size = vocab_size + bucket_size
        min_count = bucket_min if vocab_size <= max_tokens else min_count
    common = vocabulary.filter(col("count") >= min_count).toArrow().sort_by("token")
    # Append a zero-count sentinel so that every binary search returns a valid index.
    arrays = np.append(common["token"], np.iinfo(np.int64).max), np.append(
        common["count"], 0
    )
    return (
        total_tokens,
        vocab_size,
        vocabulary.sparkSession.sparkContext.broadcast(arrays),
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


class _TokenBlock:
    """A few megabytes of tokenized texts. The end token is the empty string, which cannot collide with a word."""

    def __init__(self, batch: pa.RecordBatch):
        trimmed = pc.ascii_trim_whitespace(
            pc.ascii_lower(batch["text"].cast(pa.string()))
        )
        terminated = pc.ascii_ltrim_whitespace(
            pc.binary_join_element_wise(trimmed, "", " ")
        )
        tokens = pc.ascii_split_whitespace(terminated)
        encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
        distinct_tokens = encoded.dictionary.to_numpy(zero_copy_only=False)
        self.doc_ids = batch["doc_id"]
        self.hashes = np.fromiter(
            map(xxh64_intdigest, distinct_tokens), np.uint64, len(distinct_tokens)
        ).view(np.int64)
        self.codes = encoded.indices.to_numpy()
        self.bounds = tokens.offsets.to_numpy()
        self.texts = pc.binary_join(tokens, " ").cast(pa.binary()).to_pylist()

    def grams(self) -> np.ndarray:
        """Return the n-grams of all texts in the block."""
        return np.concatenate([extract_grams(text) for text in self.texts])

    def counts(self) -> tuple[Counts, Counts]:
        """Return the token counts and the n-gram counts."""
        order = np.argsort(self.hashes)
        return (self.hashes[order], np.bincount(self.codes)[order]), np.unique(
            self.grams(), return_counts=True
        )

    def per_text(self, token_values: np.ndarray) -> np.ndarray:
        """Sum `token_values`, which has one entry per distinct token, over the tokens of each text."""
        return np.add.reduceat(token_values[self.codes], self.bounds[:-1])


def _iter_token_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[_TokenBlock]:
    yield from map(_TokenBlock, split_into_blocks(batches, block_bytes))
    # Workers are reused across tasks, and Arrow would otherwise hold the freed memory for the worker's lifetime.
    pa.default_memory_pool().release_unused()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial token and n-gram counts, aggregating across blocks until the key limit is reached."""
    blocks = _iter_token_blocks(batches, _COUNTED_BYTES)
    for first_block in blocks:
        tokens, grams = first_block.counts()
        while len(tokens[0]) + len(grams[0]) < _COUNTED_KEYS and (
            block := next(blocks, None)
        ):
            tokens, grams = map(_merge_counts, (tokens, grams), block.counts())
        for is_token, (keys, counts) in ((True, tokens), (False, grams)):
            partial_counts = pa.table(
                {"is_token": np.full(len(keys), is_token), "key": keys, "count": counts}
            )
            yield from partial_counts.to_batches(_ROWS_PER_BATCH)


def _merge_counts(*sides: Counts) -> Counts:
    keys, counts = map(np.concatenate, zip(*sides, strict=True))
    # A stable sort merges sorted runs in linear time.
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    is_last = np.append(keys[1:] != keys[:-1], True)
    return keys[is_last], np.diff(counts[order].cumsum()[is_last], prepend=0)


def _score_batches(
    batches: Iterator[pa.RecordBatch],
    common: Broadcast,
    mixer: ContextMixer,
    shards: int,
) -> Iterator[pa.RecordBatch]:
    """Compute partial scores from broadcast data. `gain` is the common tokens' log10 gain over unknown tokens."""
    cache = GramCache()
    for block_index, block in enumerate(_iter_token_blocks(batches, _SCORED_BYTES)):
        hashes, counts = common.value
        order = np.argsort(block.hashes)
        positions = np.empty_like(block.hashes)
        positions[order] = hashes.searchsorted(block.hashes[order])
        token_counts = np.where(hashes[positions] == block.hashes, counts[positions], 0)
        unmatched_positions = np.flatnonzero((token_counts == 0)[block.codes])
        unmatched_hashes = block.hashes[block.codes[unmatched_positions]]
        yield pa.record_batch(
            {
                "doc_id": block.doc_ids,
                "n_tokens": np.diff(block.bounds).astype(np.int64),
                "n_known": block.per_text(np.sign(token_counts)),
                "gain": block.per_text(np.log10(1 + token_counts / SMOOTHING)),
                "others": pa.ListArray.from_arrays(
                    unmatched_positions.searchsorted(block.bounds), unmatched_hashes
                ),
                "n_bytes": [len(text) + 1 for text in block.texts],
                **_score_or_request_contexts(block, block_index, mixer, shards, cache),
            }
        )


def _score_or_request_contexts(
    block: _TokenBlock,
    block_index: int,
    mixer: ContextMixer,
    shards: int,
    cache: GramCache,
) -> dict:
    """Return the `bits` column, or the columns for deferred scoring if the mixer has rare contexts.

    Deferred rows hold their block id and position. The first also holds all of the block's texts and lookup requests.
    """
    if not mixer.has_rare:
        return {"bits": mixer.code_lengths(block.texts, memo=cache)}
    missing_contexts = mixer.common.value.lacking(block.grams())
    n_texts = len(block.texts)
    return {
        "block": np.full(n_texts, TaskContext.get().partitionId() << 32 | block_index),
        "place": np.arange(n_texts),
        "texts": [serialize_table(pa.table({"text": block.texts}))]
        + [None] * (n_texts - 1),
        "requests": build_context_requests(missing_contexts, shards, n_texts),
    }
