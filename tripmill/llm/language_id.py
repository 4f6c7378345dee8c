"""Language identification: a linear softmax classifier over averaged hashed subword embeddings, with a reject option.

The model follows Joulin et al. (2017). It is trained with stochastic gradient descent on a bounded sample, using
Spark to extract the subwords, and is then applied to every text without a shuffle. Part of the sample is held out
to calibrate the confidence scores and set the rejection threshold.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from tripmill.llm.columns import text_or_empty, with_struct_fields
from tripmill.llm.tasks import apply_text_udf
from tripmill.workspace import stage

UNDETERMINED = "und"
SAMPLE_SIZE = 3000
BUCKET_BITS = 16
DIMENSIONS = 16
EPOCHS = 4
FALSE_REJECTION_RATE = 0.002
# Bounds on the calibrated threshold: a language must outweigh all others combined, and 4:1 odds always suffice.
THRESHOLD_RANGE = (0.5, 0.8)

_LETTER_PATTERN = r"\p{L}"
_NOT_LETTERS = (string.digits + string.punctuation).encode()
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))
_CALIBRATE_EVERY = 5
_LEARNING_RATE = 0.5

# A text's distinct subword buckets, their counts, and its language index.
Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model. Averaging commutes with the linear layer, so `logits` holds that layer's output per bucket.

    The mean logits are scaled by `sharpness`. The scale is reduced for short texts, and halved at `damping` subwords.
    """

    languages: Sequence[str]
    logits: np.ndarray
    sharpness: float = 1.0
    damping: float = 0.0
    threshold: float = THRESHOLD_RANGE[0]

    def probabilities(
        self, mean_logits: np.ndarray, subword_count: np.ndarray | int
    ) -> np.ndarray:
        """Return the calibrated probability of each language."""
        return _softmax(
            mean_logits
            * self.sharpness
            * subword_count
            / (subword_count + self.damping)
        )

    def predict(self, text: bytes, has_letter: bool) -> tuple[str, float, bool]:
        """Return the most likely language, its probability, and whether the text is rejected."""
        if not has_letter or not self.languages:
            return UNDETERMINED, 0.0, not has_letter
        buckets = subword_buckets(text)
        mean_logits = (
            np.ones(len(buckets), np.float32)
            @ self.logits.take(buckets, axis=0)
            / len(buckets)
        )
        probs = self.probabilities(mean_logits.astype(float), len(buckets))
        return (
            self.languages[probs.argmax()],
            float(probs.max()),
            bool(probs.max() < self.threshold),
        )


def subword_buckets(text: bytes) -> np.ndarray:
    """Return the hash buckets of all 2- to 4-byte n-grams within lowercased words, including word boundaries."""
    words = (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_NON_LETTERS_TO_SPACES)
        .split()
    )
    byte_values = np.frombuffer(b" %b " % b" ".join(words), np.uint8).astype(np.uint32)
    is_in_word = byte_values[1:-1] != ord(" ")
    bigrams = byte_values[:-1] << 8 | byte_values[1:]
    trigrams = bigrams[:-1] << 8 | byte_values[2:]
    fourgrams = trigrams[:-1] << 8 | byte_values[3:]
    subwords = np.concatenate(
        [bigrams, trigrams[is_in_word], fourgrams[is_in_word[:-1] & is_in_word[1:]]]
    )
    return subwords * np.uint32(0x9E3779B1) >> (32 - BUCKET_BITS)


def fit_language_identifier(
    docs_df: DataFrame,
    label_col: str = "lang",
    sample_size: int = SAMPLE_SIZE,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
    seed: int = 0,
) -> LanguageIdentifier:
    """Fit the model on the full texts of at most `sample_size` rows, roughly balanced across languages.

    Rows with no label or no letters are ignored. The threshold is set to reject about `false_rejection_rate` of
    correctly identified texts, within the limits of `THRESHOLD_RANGE`.
    """
    bucket_counts = apply_text_udf(
        _count_buckets, "buckets array<int>, counts array<int>"
    )
    sample_df = _stratified_sample(docs_df, label_col, sample_size, seed).select(
        "language", "lot", bucket_counts.alias("subwords")
    )
    table = (
        sample_df.orderBy("lot", "language", "subwords")
        .limit(sample_size)
        .select("language", "subwords.*")
        .toArrow()
    )
    by_language: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
    for language, buckets, counts in zip(*table.columns, strict=True):
        by_language.setdefault(language.as_py(), []).append(
            (buckets.values.to_numpy(), counts.values.to_numpy())
        )

    languages = sorted(by_language)
    training_set = []
    calibration_set = []
    for language_index, language in enumerate(languages):
        for position, subwords in enumerate(by_language[language], start=1):
            (training_set if position % _CALIBRATE_EVERY else calibration_set).append(
                (*subwords, language_index)
            )
    model = LanguageIdentifier(
        languages, _train_sgd(training_set, len(languages), seed)
    )
    return (
        _calibrate(model, calibration_set, false_rejection_rate)
        if calibration_set
        else model
    )


def identify_languages(docs_df: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add `lang_pred`, its calibrated probability `score`, and a `rejected` flag for low-confidence predictions.

    Predictions depend only on the full text, so identical texts get identical results. A text that is null or has
    no letters is labelled `und`, scores 0 and is rejected. Ties go to the first language in code point order. A model
    fitted on no data predicts `und` for every text, and rejects only those without letters.
    """
    schema = "lang_pred string, score double, rejected boolean"
    return with_struct_fields(
        docs_df,
        apply_text_udf(model.predict, schema, text_or_empty().rlike(_LETTER_PATTERN)),
    )


def _stratified_sample(
    docs_df: DataFrame, label_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Return the rows with the lowest sampling keys (`lot`), scaled by language frequency to balance the sample."""
    labelled_df = docs_df.select(
        "doc_id", "text", col(label_col).cast("string").alias("language")
    )
    usable_df = labelled_df.filter(
        col("language").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    # The sample cannot contain more languages than rows, which bounds the size of this broadcast table.
    language_counts_df = (
        labelled_df.groupBy("language")
        .count()
        .dropna()
        .orderBy(desc("count"), "language")
        .limit(sample_size)
    )
    uniform_hash = (
        shiftrightunsigned(xxhash64("doc_id", octet_length("text"), lit(seed)), 11)
        / 2.0**53
    )
    keyed_df = usable_df.join(
        broadcast(stage(language_counts_df)), "language"
    ).withColumn("lot", uniform_hash * col("count"))
    cutoff = (
        keyed_df.select("lot")
        .orderBy("lot")
        .limit(sample_size)
        .agg(F.max("lot"))
        .first()[0]
    )
    return keyed_df.filter(col("lot") <= lit(cutoff))


def _count_buckets(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    buckets, counts = np.unique(subword_buckets(text), return_counts=True)
    return buckets.astype(np.int32), counts.astype(np.int32)


def _train_sgd(
    examples: Sequence[Example], num_languages: int, seed: int
) -> np.ndarray:
    """Fit the embeddings and the output layer, one example at a time, and return their product.

    Embeddings are initialised to zero so that unseen subwords do not favour any language.
    """
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    output_weights = rng.normal(
        0, DIMENSIONS**-0.5, (DIMENSIONS, num_languages)
    ).astype(np.float32)
    example_order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(EPOCHS)]
    )
    for step, example_index in enumerate(example_order):
        buckets, counts, language_index = examples[example_index]
        frequencies = (counts / counts.sum()).astype(np.float32)
        bucket_embeddings = embeddings.take(buckets, axis=0)
        hidden = frequencies @ bucket_embeddings
        error = _softmax(hidden @ output_weights)
        error[language_index] -= 1
        error *= _LEARNING_RATE * (1 - step / len(example_order))
        # Divide by the squared norms so that long and short texts change the logits by the same amount.
        embeddings[buckets] = bucket_embeddings - np.outer(
            frequencies / (frequencies @ frequencies), output_weights @ error
        )
        output_weights -= np.outer(hidden / (1 + hidden @ hidden), error)
    return embeddings @ output_weights


def _calibrate(
    model: LanguageIdentifier, examples: Sequence[Example], false_rejection_rate: float
) -> LanguageIdentifier:
    """Choose the scaling that minimises held-out log loss, then threshold at a quantile of correct-prediction scores."""
    subword_counts = np.array([[counts.sum()] for _, counts, _ in examples])
    logits = (
        np.stack([counts @ model.logits[buckets] for buckets, counts, _ in examples])
        / subword_counts
    )
    labels = np.array([language_index for _, _, language_index in examples])
    # Label smoothing, equivalent to one extra example of unknown language, avoids overconfidence on error-free samples.
    smoothing = 1 / (len(examples) + 1)
    targets = np.eye(len(model.languages))[labels] * (1 - smoothing) + smoothing / len(
        model.languages
    )

    param_grid = product(np.geomspace(0.25, 16, 25), (0, 10, 30, 100, 300))
    best_model = min(
        (
            replace(model, sharpness=float(sharpness), damping=damping)
            for sharpness, damping in param_grid
        ),
        key=lambda candidate: -(
            targets * np.log(candidate.probabilities(logits, subword_counts) + 1e-300)
        ).sum(),
    )
    probs = best_model.probabilities(logits, subword_counts)
    correct_scores = np.sort(probs.max(axis=1)[probs.argmax(axis=1) == labels])
    rank = int(false_rejection_rate * len(correct_scores))
    return replace(
        best_model,
        threshold=float(
            np.clip(correct_scores[rank - 1] if rank else 0, *THRESHOLD_RANGE)
        ),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
