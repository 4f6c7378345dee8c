"""A byte-level language model using logistic context mixing, based on the PAQ compressors (Mahoney, 2005).

Each byte is predicted bit by bit, in four steps:

1. For each context order (the previous one to five bytes), the zeros and ones that follow are counted exactly.
2. A mixer sums the log odds of these counts, with weights gated by the confidence of the high-order contexts.
3. An adaptive probability map calibrates the result, conditioned on the preceding bits of the byte.
4. A final mixer is reset for each text and trained online on the part of that text processed so far.

The first three steps depend only on a *gram*: a byte and the five bytes before it. Spark therefore aggregates the
corpus into gram counts and fits these steps on all of them, and each task evaluates them once per distinct gram.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tripmill.llm.context_counts import (
    CONTEXT_ORDERS,
    ContextCounts,
    RareContexts,
    count_contexts,
    repartition_and_group,
    look_up_contexts,
    build_context_requests,
)
from tripmill.llm.tasks import sigmoid
from tripmill.workspace import stage

# Maximum size of the broadcast table of context counts.
TABLE_BYTES = 32 << 20
# The final mixer updates after every byte at the start of a text, then at growing intervals of up to this many bytes.
MAX_STRIDE = 256
ADAPTATION_RATE = 2e-4

# This byte never occurs in UTF-8, so it serves as both the start padding and the end-of-text marker.
_BOUNDARY_BYTE = b"\xff"
_PRIOR_COUNT = np.float32(0.3)
_GATED_ORDERS, _GATES = 3, 4**3
_NUM_KNOTS = 17
_GRAMS_PER_CHUNK = 8192
_GRAMS_PER_STEP = 2048
_GRAMS_PER_LEARNER = 65_536
_BYTES_PER_CHUNK = 16_384
# Maximum number of grams whose final mixer inputs are cached per task, at 192 bytes each.
_MAX_CACHED_GRAMS = 500_000
_CACHE_LINE_BYTES = 64

# Lookup tables indexed by byte and bit position: the bit, and the preceding bits prefixed with a 1.
_BYTES, _PLACES = np.ogrid[:256, :8]
_BIT = (_BYTES >> (7 - _PLACES)) & 1
_PREFIX = (_BYTES | 256) >> (8 - _PLACES)
_SIGN = (2 * _BIT - 1).astype(np.float32)

# Counts for the common contexts and for any required rare contexts.
_Tables = tuple[ContextCounts, ContextCounts | None]


class GramCache:
    """Cache of one model's final mixer `inputs` for the first grams a task sees, reused for later texts.

    `inputs` is indexed by gram, input and bit. Row 0 is all zeros and pads positions past the end of a text.
    """

    def __init__(self) -> None:
        self._grams = pd.Index([-1])
        self.inputs = _allocate_aligned_inputs(1)

    def rows_of(
        self, grams: np.ndarray, evaluate: Callable[[np.ndarray, np.ndarray], None]
    ) -> np.ndarray:
        """Return each gram's index in `inputs`, valid until the next call. `evaluate(grams, rows)` fills in misses."""
        rows = self._grams.get_indexer(pd.Index(grams, copy=False))
        num_cached = len(self._grams)
        is_miss = rows < 0
        new_rows, grams = pd.factorize(
            grams[is_miss], size_hint=np.count_nonzero(is_miss) // 4
        )
        new_rows += num_cached
        rows[is_miss], required_size = new_rows, num_cached + len(grams)
        if required_size > len(self.inputs):
            old_inputs, self.inputs = self.inputs, _allocate_aligned_inputs(
                required_size + _MAX_CACHED_GRAMS
            )
            self.inputs[:num_cached] = old_inputs[:num_cached]
        evaluate(grams, self.inputs[num_cached:required_size])
        if num_cached < _MAX_CACHED_GRAMS:
            self._grams = pd.Index(
                np.append(self._grams, grams[: _MAX_CACHED_GRAMS - num_cached])
            )
        return rows


def _allocate_aligned_inputs(grams: int) -> np.ndarray:
    """Allocate a zeroed, cache-line-aligned array, so reading one gram's inputs touches as few lines as possible."""
    num_bytes = grams * (len(CONTEXT_ORDERS) + 1) * 8 * 4
    buffer = np.zeros(num_bytes + _CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:num_bytes]
        .view(np.float32)
        .reshape(grams, len(CONTEXT_ORDERS) + 1, 8)
    )


class ContextMixer(NamedTuple):
    """A fitted model: `common` context counts, mixer `weights` per gate, and calibration `corrections`.

    If `has_rare` is true, its methods also require the `rare` counts for contexts missing from `common`.
    """

    common: Broadcast
    has_rare: bool
    weights: np.ndarray
    corrections: np.ndarray

    def code_lengths(
        self,
        texts: Sequence[bytes],
        learning_rate: float = ADAPTATION_RATE,
        rare: ContextCounts | None = None,
        memo: GramCache | None = None,
    ) -> np.ndarray:
        """Return each text's code length in bits, including its end marker. Texts are scored independently.

        Sharing a `memo` cache across calls speeds them up without changing the results.
        """
        memo = memo or GramCache()
        rows = memo.rows_of(
            np.concatenate([extract_grams(text) for text in texts]),
            partial(self._evaluate, rare=rare),
        )
        return _score_adaptively(
            memo.inputs,
            rows,
            np.array([len(text) + 1 for text in texts]),
            learning_rate,
        )

    def final_inputs(
        self, grams: np.ndarray, rare: ContextCounts | None = None
    ) -> np.ndarray:
        """Return the calibrated log odds and each order's offset from them. Positive values favour the actual bit."""
        inputs = _allocate_aligned_inputs(len(grams))
        self._evaluate(grams, inputs, rare)
        return inputs.swapaxes(1, 2)

    def _evaluate(
        self, grams: np.ndarray, inputs: np.ndarray, rare: ContextCounts | None
    ) -> None:
        if self.has_rare and rare is None:
            raise ValueError("this model needs the counts of its rare contexts as well")
        for chunk, log_odds, gates in _predict_chunks(
            grams, (self.common.value, rare), _GRAMS_PER_CHUNK
        ):
            mixed = _mix_log_odds(log_odds, gates, self.weights)
            calibrated = mixed + self.corrections.take(
                _calibration_bins(grams[chunk], mixed)
            )
            signs = _SIGN.take(grams[chunk] & 255, axis=0)
            log_odds -= calibrated
            log_odds *= signs
            inputs[chunk, 0], inputs[chunk, 1:] = calibrated * signs, log_odds.swapaxes(
                0, 1
            )


def extract_grams(text: bytes) -> np.ndarray:
    """Encode each byte and the end marker as an integer, with that byte lowest and its context in the higher bytes."""
    windows = np.ndarray(
        len(text) + 1, ">i8", _BOUNDARY_BYTE * 7 + text + _BOUNDARY_BYTE, strides=1
    )
    return windows & ((1 << 8 * (max(CONTEXT_ORDERS) + 1)) - 1)


def fit_context_mixer(
    grams: DataFrame, max_broadcast_bytes: int = TABLE_BYTES
) -> tuple[ContextMixer, RareContexts | None]:
    """Fit the model on a staged table of each distinct `gram` and its `count`. Return the model and its rare contexts.

    Counts for the most frequent contexts are broadcast, up to `max_broadcast_bytes`. The rest are looked up
    with a join, so the limit does not affect the results.
    """
    counts, rare_contexts = count_contexts(grams, max_broadcast_bytes)
    common = grams.sparkSession.sparkContext.broadcast(counts)
    has_rare = rare_contexts is not None
    num_partitions = math.ceil(max(grams.count(), 1) / _GRAMS_PER_LEARNER)
    num_orders = len(CONTEXT_ORDERS)
    partitioned_df = grams.selectExpr(
        "gram",
        "count",
        "xxhash64(gram) AS lot",
        f"pmod(xxhash64(gram), {num_partitions}) AS share",
    )
    sum_partitions = partial(
        _sum_over_partitions,
        partitioned_df,
        common,
        (
            _look_up_rare_by_partition(partitioned_df, common, rare_contexts)
            if has_rare
            else None
        ),
    )

    # Average the per-partition weights, weighting each by its curvature as a measure of confidence.
    initial_weights, prior = _init_mixer()
    mixer_stats = sum_partitions(_learn_weights, (_GATES, num_orders, num_orders + 1))
    weight_delta = np.linalg.solve(
        prior + mixer_stats[..., :num_orders], mixer_stats[..., num_orders:]
    )
    weights = (initial_weights + weight_delta[..., 0]).astype(np.float32)

    errors, abs_errors = sum_partitions(
        partial(_calibration_errors, weights=weights), (2, 256 * _NUM_KNOTS)
    )
    return (
        ContextMixer(
            common,
            has_rare,
            weights,
            (2 * errors / (abs_errors + 20)).astype(np.float32),
        ),
        rare_contexts,
    )


def _predict_chunks(
    grams: np.ndarray, tables: _Tables, chunk_size: int, unseen: bool = False
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each chunk's slice, its log odds of a 1 (by order, gram and bit), and its gates (by gram and bit).

    If `unseen` is true, use leave-one-out counts: subtract one occurrence of the gram, as if it came from a new text.
    """
    suffixes, indices, by_order = grams, np.arange(len(grams)), []
    # Deduplicate suffixes so that each is predicted only once.
    for order in reversed(CONTEXT_ORDERS):
        suffixes, inverse = np.unique(
            suffixes & (1 << 8 * (order + 1)) - 1, return_inverse=True
        )
        indices = inverse.take(indices)
        by_order.insert(
            0,
            (
                indices,
                *_log_odds_and_confidence(
                    suffixes | 1 << 8 * (order + 1), tables, unseen
                ),
            ),
        )
    for chunk in _iter_chunks(len(grams), chunk_size):
        log_odds, gates = (
            np.stack(
                [
                    log_odds.take(indices[chunk], axis=0)
                    for indices, log_odds, _ in by_order
                ]
            ),
            0,
        )
        for indices, _, confidence in by_order[-_GATED_ORDERS:]:
            gates = 4 * gates + confidence.take(indices[chunk], axis=0)
        yield chunk, log_odds, gates.astype(np.intp)


def _log_odds_and_confidence(
    suffixes: np.ndarray, tables: _Tables, unseen: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log odds of a 1 and a confidence level from 0 to 3, both indexed by suffix and bit."""
    log_odds = np.empty((len(suffixes), 8), np.float32)
    confidence = np.empty((len(suffixes), 8), np.uint8)
    for chunk in _iter_chunks(len(suffixes), _GRAMS_PER_CHUNK):
        zeros, ones = _get_bit_counts(suffixes[chunk], tables, unseen)
        log_odds[chunk], total = (
            np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT)).T,
            zeros + ones,
        )
        confidence[chunk] = ((total > 0).view(np.uint8) + (total > 3) + (total > 31)).T
    return log_odds, confidence


def _get_bit_counts(
    suffixes: np.ndarray, tables: _Tables, unseen: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the counts of zeros and ones at each bit of a byte given its context, indexed by bit and suffix."""
    common, rare = tables
    prefix_counts = common.sharing(suffixes)
    if rare is not None:
        missing = np.flatnonzero(prefix_counts[0] == 0)
        prefix_counts[:, missing] = rare.sharing(suffixes[missing])
    matches = prefix_counts[1:].astype(np.float32)
    mismatches = (prefix_counts[:-1] - prefix_counts[1:]).astype(np.float32)
    if unseen:
        matches = np.maximum(matches - 1, 0)
    is_one = (_BIT.T == 1).take(suffixes & 255, axis=1)
    return np.where(is_one, mismatches, matches), np.where(is_one, matches, mismatches)


def _mix_log_odds(
    log_odds: np.ndarray, gates: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return (log_odds * weights.T.take(gates, axis=1)).sum(axis=0)


def _calibration_bins(grams: np.ndarray, mixed: np.ndarray) -> np.ndarray:
    knots = np.clip(mixed + _NUM_KNOTS / 2, 0, _NUM_KNOTS - 1).astype(np.intp)
    return _PREFIX.take(grams & 255, axis=0) * _NUM_KNOTS + knots


def _init_mixer() -> tuple[np.ndarray, np.ndarray]:
    """Return uniform initial weights for every gate, and the prior curvature that regularises towards them."""
    num_orders = len(CONTEXT_ORDERS)
    return np.full((_GATES, num_orders), 1 / num_orders), np.tile(
        50 * np.eye(num_orders), (_GATES, 1, 1)
    )


def _learn_weights(
    grams: np.ndarray, counts: np.ndarray, tables: _Tables
) -> np.ndarray:
    """Run online Newton steps on one partition. Return the added curvature and the curvature-weighted weight delta."""
    initial_weights, prior = _init_mixer()
    weights = initial_weights.copy()
    curvature = prior.copy()
    for chunk, log_odds, gates in _predict_chunks(
        grams, tables, _GRAMS_PER_STEP, unseen=True
    ):
        errors = (
            _BIT[grams[chunk] & 255] - sigmoid(_mix_log_odds(log_odds, gates, weights))
        ) * counts[chunk, None]
        for gate in np.unique(gates):
            gate_inputs = log_odds[:, gates == gate]
            gate_errors = errors[gates == gate]
            curvature[gate] += (gate_inputs * np.abs(gate_errors)) @ gate_inputs.T
            weights[gate] += np.linalg.solve(
                curvature[gate], 2 * gate_inputs @ gate_errors
            )
    return np.concatenate(
        [curvature - prior, curvature @ (weights - initial_weights)[..., None]], axis=-1
    )


def _calibration_errors(
    grams: np.ndarray, counts: np.ndarray, tables: _Tables, weights: np.ndarray
) -> np.ndarray:
    """Sum the mixer's signed and absolute errors for each bin of the probability map."""
    sums = np.zeros((2, 256 * _NUM_KNOTS))
    for chunk, log_odds, gates in _predict_chunks(
        grams, tables, _GRAMS_PER_CHUNK, unseen=True
    ):
        mixed = _mix_log_odds(log_odds, gates, weights)
        errors = (
            (_BIT[grams[chunk] & 255] - sigmoid(mixed)) * counts[chunk, None]
        ).ravel()
        bins = _calibration_bins(grams[chunk], mixed).ravel()
        sums += [
            np.bincount(bins, terms, sums.shape[1])
            for terms in (errors, np.abs(errors))
        ]
    return sums


def _look_up_rare_by_partition(
    dealt: DataFrame, common: Broadcast, rare_contexts: RareContexts
) -> DataFrame:
    """Look up the rare context counts needed by each partition (`share`) of the grams in `dealt`."""
    num_shards = rare_contexts.shards

    def build_requests(partition: pa.Table) -> pa.Table:
        missing = common.value.lacking(partition["gram"].to_numpy())
        return pa.table(
            {
                "share": partition["share"][:1],
                "requests": build_context_requests(missing, num_shards),
            }
        )

    partitions = repartition_and_group(dealt.select("share", "gram"), "share")
    requests_df = stage(
        partitions.applyInArrow(
            build_requests, "share long, requests map<long, binary>"
        )
    )
    return stage(look_up_contexts(requests_df, rare_contexts, "share"))


def _sum_over_partitions(
    dealt: DataFrame,
    common: Broadcast,
    rare: DataFrame | None,
    measure: Callable,
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays from `measure(grams, counts, tables)` over evenly sized, shuffled partitions of the grams."""

    def measure_partition(
        partition: pa.Table, lookup_results: pa.Table | None
    ) -> pa.Table:
        partition = partition.sort_by("lot")
        tables = common.value, (
            None if lookup_results is None else ContextCounts.of_answers(lookup_results)
        )
        values = measure(
            partition["gram"].to_numpy(), partition["count"].to_numpy(), tables
        ).ravel()
        return pa.table({"cell": np.flatnonzero(values), "value": values[values != 0]})

    total = np.zeros(shape)
    schema = "cell long, value double"
    partitions = repartition_and_group(dealt, "share")
    if rare is None:
        partial_sums_df = partitions.applyInArrow(
            lambda partition: measure_partition(partition, None), schema
        )
    else:
        partial_sums_df = partitions.cogroup(
            repartition_and_group(rare, "share")
        ).applyInArrow(measure_partition, schema)
    for flat_index, value in partial_sums_df.groupBy("cell").sum("value").collect():
        total.flat[flat_index] = value
    return total


def _score_adaptively(
    inputs: np.ndarray, rows: np.ndarray, lengths: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Return code lengths in bits for texts with concatenated `rows`, scored in lockstep with one final mixer each."""
    longest_first = np.argsort(-lengths)
    ends = np.cumsum(lengths)
    ends = ends[longest_first, None]
    lengths = lengths[longest_first]
    starts = ends - lengths[:, None]
    num_inputs = inputs.shape[1]
    flat_inputs = inputs.reshape(-1, 8)
    weights = np.zeros((len(lengths), 1, num_inputs), np.float32)
    bits = np.zeros(len(lengths))
    weights[..., 0], input_offsets = 1, np.arange(num_inputs)[:, None]
    for offset, stride in _iter_strides(lengths[0]):
        num_active = np.count_nonzero(lengths > offset)
        positions = starts[:num_active] + np.arange(offset, offset + stride)
        is_padding = positions >= ends[:num_active]
        row_offsets = (
            num_inputs
            * np.where(is_padding, 0, rows.take(positions, mode="clip"))[:, None]
        )
        for chunk in _iter_chunks(num_active, _BYTES_PER_CHUNK // stride):
            # Gather each input into one contiguous row, the fastest layout for matrix multiplication.
            features = flat_inputs.take(
                row_offsets[chunk] + input_offsets, axis=0, mode="clip"
            ).reshape(-1, num_inputs, 8 * stride)
            error_odds = -weights[chunk] @ features
            np.exp(error_odds.clip(-30, 30, out=error_odds), out=error_odds)
            error_odds.reshape(-1, stride, 8)[is_padding[chunk]] = 0
            inverse_probs = 1 + error_odds
            # A product of eight of these factors cannot overflow a double, so take one logarithm per eight.
            bits[chunk] += np.log2(
                inverse_probs.reshape(-1, 8, stride).prod(axis=1, dtype=float)
            ).sum(axis=1)
            weights[chunk, 0] += learning_rate * np.vecdot(
                features, np.divide(error_odds, inverse_probs, out=error_odds)
            )
    return bits[np.argsort(longest_first)]


def _iter_strides(length: int) -> Iterator[tuple[int, int]]:
    """Yield (offset, stride) for each update interval. The stride is half the offset, clamped to [1, `MAX_STRIDE`]."""
    offset = 0
    while offset < length:
        stride = min(max(offset // 2, 1), MAX_STRIDE)
        yield offset, stride
        offset += stride


def _iter_chunks(count: int, chunk_size: int) -> Iterator[slice]:
    return (
        slice(start, min(start + chunk_size, count))
        for start in range(0, count, chunk_size)
    )
