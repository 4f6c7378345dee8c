"""Quality classifier: a factorisation machine (Rendle, 2010) over word, structure and metadata features.

Each feature has a weight and a short vector of latent factors, and the interaction of two features is the dot
product of their vectors. The sum over all pairs equals half the difference between the square of the sum and the
sum of the squares, so scoring is linear in the text length. Spark extracts features from a bounded sample for
training, and scores every text without a shuffle.
"""

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, expr, lit, xxhash64

from tripmill.llm.columns import with_struct_fields
from tripmill.llm.tasks import apply_text_udf, sigmoid
from tripmill.workspace import stage

SAMPLE_SIZE = 8000
THRESHOLD = 0.7
NUM_BUCKETS = 1 << 15
RANK = 8
UPDATES = 16_000
MAX_EPOCHS = 20
# SQL expressions for document-level features: the size bucket, and whether the text mentions a licence.
METADATA_EXPRESSIONS = (
    "floor(log2(1 + coalesce(octet_length(text), 0)))",
    "coalesce(contains(text, 'Licen'), false)",
)

_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "#*$%&<>",
    "|",
    "!?",
    ".,",
    "\n",
)
_BYTE_CLASS_MASK = np.array(
    [
        [chr(byte) in class_chars for byte in range(256)]
        for class_chars in _BYTE_CLASSES
    ],
    float,
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 7
_LEARNING_RATE = 0.05
_WEIGHT_DECAY, _FACTOR_DECAY = 0.002, 0.02

# A sparse feature vector as (indexes, values). The text statistics come first.
Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FactorisationMachine:
    """A fitted model. Statistics are standardised by `centre` and `spread`; `bias` is a one-element array."""

    metadata: Sequence[str]
    centre: np.ndarray
    spread: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def standardised(self, values: np.ndarray) -> np.ndarray:
        """Return the feature values with the statistics converted to z-scores and clipped to [-4, 4]."""
        statistics = np.clip(
            (values[:_NUM_STATISTICS] - self.centre) / self.spread, -4, 4
        )
        return np.concatenate([statistics, values[_NUM_STATISTICS:]])

    def logit(self, indexes: np.ndarray, values: np.ndarray) -> float:
        """Return the sum of the bias, the linear terms and all pairwise interactions."""
        factors = self.factors.take(indexes, axis=0)
        factor_sum = values @ factors
        interactions = (factor_sum @ factor_sum - (values**2 @ factors**2).sum()) / 2
        return float(self.bias[0] + values @ self.weights[indexes] + interactions)

    def learn(
        self,
        indexes: np.ndarray,
        values: np.ndarray,
        label: float,
        learning_rate: float,
    ) -> None:
        """Apply one gradient descent step on the log loss of a single example."""
        error = sigmoid(self.logit(indexes, values)) - label
        factors = self.factors.take(indexes, axis=0)
        value_column = values[:, None]
        leave_one_out_sums = values @ factors - value_column * factors
        self.bias[0] -= learning_rate * error
        self.weights[indexes] -= learning_rate * (
            error * values + _WEIGHT_DECAY * self.weights[indexes]
        )
        gradient = error * value_column * leave_one_out_sums
        self.factors[indexes] = factors - learning_rate * (
            gradient / max(1.0, np.linalg.norm(gradient)) + _FACTOR_DECAY * factors
        )

    def score(self, text: bytes, facts: Sequence[int]) -> float:
        """Return the probability of label 1 for a text and its hashed metadata, `facts`."""
        indexes, values = features_of(text, facts)
        return float(sigmoid(self.logit(indexes, self.standardised(values))))


def features_of(text: bytes, facts: Sequence[int]) -> Features:
    """Extract a text's features: structural statistics, hashed metadata and a unit-length hashed bag of words."""
    words = text.lower().split()
    lines = text.splitlines()
    word_counts = Counter(words)
    counts = np.fromiter(word_counts.values(), float, len(word_counts))
    n_bytes, n_words, n_lines = (max(len(items), 1) for items in (text, words, lines))
    ratios = (
        *_BYTE_CLASS_MASK
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / n_bytes,
        len(word_counts) / n_words,
        counts.max(initial=0) / n_words,
        1 - max(len(set(lines)), 1) / n_lines,
        1 / n_words,
    )
    sizes = (n_words, n_bytes / n_words, n_words / n_lines)
    hashes = np.concatenate(
        [
            np.array(facts, np.int64),
            np.fromiter(map(crc32, word_counts), np.int64, len(word_counts)),
        ]
    )
    indexes = np.concatenate(
        [np.arange(_NUM_STATISTICS), _NUM_STATISTICS + hashes % NUM_BUCKETS]
    )
    values = np.concatenate(
        [np.sqrt(ratios), np.log(sizes), np.ones(len(facts)), np.sqrt(counts / n_words)]
    )
    return indexes.astype(np.int32), values.astype(np.float32)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    metadata: Sequence[str] = METADATA_EXPRESSIONS,
    sample_size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> FactorisationMachine:
    """Fit a classifier for the 0/1 `label_col` of `labels` on the full texts of at most `sample_size` documents.

    `metadata` lists SQL expressions over the documents, used as categorical features. Multiple labels for the same
    id are averaged. Null labels, null ids and labels without a matching document are ignored. With no training
    data, every score is 0.5.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("double").alias("label")
    ).filter("label BETWEEN 0 AND 1")
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    matched_labels = mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sample_hash = xxhash64("doc_id", lit(seed))
    sampled_labels = stage(
        matched_labels.orderBy(sample_hash, "doc_id").limit(sample_size)
    )
    texts = docs.select(
        "doc_id", "text", _hash_metadata_features(metadata).alias("facts")
    ).join(broadcast(sampled_labels), "doc_id")
    features = apply_text_udf(
        features_of, "indexes array<int>, values array<float>", col("facts")
    )
    sample = texts.select(
        sample_hash.alias("lot"), features.alias("features"), "label"
    ).orderBy("lot", "features")
    table = sample.limit(sample_size).select("features.*", "label").toArrow()
    indexes, values = (
        [row.values.to_numpy() for row in table[name]] for name in ("indexes", "values")
    )
    return _train_sgd(indexes, values, table["label"].to_numpy(), metadata, seed)


def score_quality(
    docs: DataFrame, model: FactorisationMachine, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score`, between 0 and 1, and `predicted`, which is 1 if `score >= threshold` and 0 otherwise.

    A score depends only on the full text and the model's metadata features, so duplicate rows score the same. A
    null text is scored as empty, and a null metadata value is its own category.
    """
    score_struct = apply_text_udf(
        lambda text, facts: (model.score(text, facts),),
        "score double",
        _hash_metadata_features(model.metadata),
    )
    return with_struct_fields(docs, score_struct).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def _hash_metadata_features(metadata: Sequence[str]) -> Column:
    return array(
        *(F.hash(lit(expression), expr(expression)) for expression in metadata)
    ).cast("array<int>")


def _train_sgd(
    indexes: Sequence[np.ndarray],
    values: Sequence[np.ndarray],
    labels: np.ndarray,
    metadata: Sequence[str],
    seed: int,
) -> FactorisationMachine:
    rng = np.random.default_rng(seed)
    n_samples = len(labels)
    statistics = np.array(
        [row[:_NUM_STATISTICS] for row in values] or [np.zeros(_NUM_STATISTICS)], float
    )
    # Features absent from the sample keep zero factors, so they contribute no interactions.
    factors = np.zeros((_NUM_STATISTICS + NUM_BUCKETS, RANK))
    seen_indexes = np.unique(np.concatenate([np.zeros(0, int), *indexes]))
    factors[seen_indexes] = rng.normal(0, 0.02, (len(seen_indexes), RANK))
    model = FactorisationMachine(
        metadata,
        centre=statistics.mean(axis=0),
        spread=np.maximum(statistics.std(axis=0), 0.05),
        bias=np.array([math.log((labels.sum() + 1) / (n_samples - labels.sum() + 1))]),
        weights=np.zeros(_NUM_STATISTICS + NUM_BUCKETS),
        factors=factors,
    )
    standardised = [model.standardised(row) for row in values]
    epochs = min(math.ceil(UPDATES / max(n_samples, 1)), MAX_EPOCHS)
    sample_order = np.concatenate([rng.permutation(n_samples) for _ in range(epochs)])
    for step, i in enumerate(sample_order):
        model.learn(
            indexes[i],
            standardised[i],
            labels[i],
            _LEARNING_RATE * (1 - step / len(sample_order)),
        )
    return model
