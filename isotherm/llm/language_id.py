"""Language identification with error-correcting output codes.

Each language has a codeword of +1/-1 bits. For every bit, a linear classifier on hashed byte n-grams is trained to
separate the +1 languages from the -1 languages. A text is assigned the language whose codeword has the lowest loss
against the predicted bits, which tolerates a few bit errors. Decoding is loss-weighted (Escalera et al., 2010): each
bit is weighted by its classifier's accuracy on that language.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_distinct,
    explode,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from isotherm.llm.documents import annotate, scratch_tables
from isotherm.llm.tasks import (
    SLICE_BYTES,
    Columns,
    slice_by_bytes,
    sum_arrays,
    sum_by_partition,
)
from isotherm.llm.words import as_bytes

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_FEATURE_BITS = 13
_NUM_FEATURES = 1 << _FEATURE_BITS

# Multiplying four bytes by an odd number that is shifted left by whole bytes hashes only the first two, three or four.
_GRAM_MULTIPLIERS = np.array([0x9E37 << 16, 0x85EBCB << 8, 0xC2B2AE35], np.uint32)[
    :, None
]

_MAX_CODE_BITS = 63
_EXAMPLES_PER_FIT = 1024
_EXCERPT_CHARS = 32
_RIDGE_PENALTY = 0.3
_SHARPNESS = 6.0


def build_codewords(num_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language: an exhaustive code if it fits, otherwise a well-separated random one."""
    if 2 ** (num_languages - 1) - 1 <= _MAX_CODE_BITS:
        splits = np.arange(1, max(2, 2 ** max(num_languages - 1, 0)))
        return np.where(splits >> np.arange(num_languages)[:, None] & 1, -1.0, 1.0)
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.where(np.arange(num_languages) % 2, -1.0, 1.0)[:, None], _MAX_CODE_BITS
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(candidates, key=lambda code: np.triu(code @ code.T, 1).max())


def _ngram_features(texts: pa.Array) -> np.ndarray:
    """Return one unit vector per text: the square roots of its hashed 2-, 3- and 4-byte n-gram frequencies."""
    features = np.zeros((len(texts), _NUM_FEATURES), np.float32)
    for row, text in zip(features, as_bytes(pc.utf8_lower(texts))):
        fourgrams = np.ndarray(len(text) + 1, "<u4", b" " + text + b"   ", strides=(1,))
        for start in range(0, len(fourgrams), SLICE_BYTES):
            buckets = _GRAM_MULTIPLIERS * fourgrams[
                start : start + SLICE_BYTES
            ].copy() >> (32 - _FEATURE_BITS)
            row += np.bincount(buckets.ravel(), minlength=_NUM_FEATURES)
        row /= len(_GRAM_MULTIPLIERS) * len(fourgrams)
    return np.sqrt(features, out=features)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    `code` and `reliability` have one row per language, and `weights` one row per feature. All have one column per bit.
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def decode(self, bit_scores: np.ndarray) -> np.ndarray:
        """Convert rows of bit scores to language probabilities using each codeword's weighted exponential loss."""
        bit_scores = bit_scores.astype(float)
        loss = sum(
            np.exp(-sign * bit_scores) @ (self.reliability * (self.code == sign)).T
            for sign in (-1, 1)
        )
        relative_scores = (loss.min(axis=1, keepdims=True) / loss) ** _SHARPNESS
        return relative_scores / relative_scores.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array, min_margin: float) -> Columns:
        if not self.languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.ones(len(texts), bool),
            )
        has_letter = (
            pc.match_substring_regex(texts, _LETTER_PATTERN)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        probs = self.decode(_ngram_features(texts) @ self.weights) * has_letter[:, None]
        *_, second_best, best = np.sort(np.pad(probs, [(0, 0), (1, 0)]), axis=1).T
        predictions = np.where(
            has_letter,
            np.array(self.languages, object)[probs.argmax(axis=1)],
            UNDETERMINED,
        )
        return predictions, best, best - second_best < min_margin


def _fit_bit_classifiers(examples: DataFrame, code: np.ndarray) -> np.ndarray:
    """Fit a ridge regression per bit on each hash partition of the examples, and average the weights."""
    num_examples = examples.count()

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        chunks = [
            (
                _ngram_features(batch["text"][row_slice]),
                code[batch["language"][row_slice].to_numpy()],
            )
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        ]
        if chunks:
            features, targets = (np.concatenate(column) for column in zip(*chunks))
            dual_coefs = np.linalg.solve(
                features @ features.T + _RIDGE_PENALTY * np.eye(len(targets)), targets
            )
            yield features.T @ dual_coefs.astype(np.float32) * (
                len(targets) / num_examples
            )

    partitioned = examples.repartition(
        math.ceil(num_examples / _EXAMPLES_PER_FIT), "text"
    ).sortWithinPartitions("text", "language")
    return sum_by_partition(partitioned, fit_partition, (_NUM_FEATURES, code.shape[1]))


def _estimate_bit_reliability(
    examples: DataFrame, code: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Estimate each bit's accuracy per language, normalised so that each language's row sums to 1."""

    def count_correct(batch: pa.RecordBatch) -> np.ndarray:
        languages = batch["language"].to_numpy()
        correct = np.zeros(code.shape)
        np.add.at(
            correct,
            languages,
            _ngram_features(batch["text"]) @ weights * code[languages] > 0,
        )
        return correct

    correct = sum_arrays(examples, count_correct, code.shape) + 1
    return correct / correct.sum(axis=1, keepdims=True)


def fit_language_model(
    docs: DataFrame,
    label_column: str = "lang",
    *,
    texts_per_language: int = 2000,
    max_languages: int = 1000,
) -> LanguageModel:
    """Fit a classifier on about `texts_per_language` distinct texts per language, or all of them if there are fewer.

    Each text is used both in full and as a short excerpt, so that short texts are recognised too. Rows with a null
    label or no letters are ignored, and duplicate rows count once. Raises `ValueError` if there are more than
    `max_languages` labels.
    """
    labelled = docs.select(col(label_column).cast("string").alias("label"), "text")
    labelled = labelled.filter(
        col("label").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    text_hash = xxhash64("text")
    label_counts = sorted(
        labelled.groupBy("label")
        .agg(count_distinct(text_hash))
        .limit(max_languages + 1)
        .collect()
    )
    if len(label_counts) > max_languages:
        raise ValueError(f"{label_column} has more than {max_languages} values")
    languages = [label for label, _ in label_counts]
    code = build_codewords(len(label_counts))
    if not languages:
        return LanguageModel(
            languages, code, np.zeros((_NUM_FEATURES, code.shape[1]), np.float32), code
        )

    label_index = (array_position(lit(languages), col("label")) - 1).cast("int")
    sample_rates = lit(
        [min(1.0, texts_per_language / count) for _, count in label_counts]
    )
    sampled = labelled.filter(
        pmod(text_hash, lit(1 << 40)) < sample_rates[label_index] * (1 << 40)
    )
    excerpt = substring("text", (length("text") / 2).cast("int"), _EXCERPT_CHARS)
    augmented = sampled.select(
        label_index.alias("language"), explode(array("text", excerpt)).alias("text")
    )
    with scratch_tables(docs.sparkSession, "language-id") as store:
        examples = store(augmented.distinct())
        weights = _fit_bit_classifiers(examples, code)
        return LanguageModel(
            languages, code, weights, _estimate_bit_reliability(examples, code, weights)
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, min_margin: float = 0.5
) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1, and `ambiguous` (the top two scores differ by less than `min_margin`).

    If the text is null or has no letters, or the model has no languages, the result is "und" with score 0 and is
    flagged as ambiguous. Ties go to the first language by name. The result depends only on the text.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(
        docs,
        lambda texts: broadcast_model.value.predict(texts, min_margin),
        "lang_pred string, score double, ambiguous boolean",
    )
