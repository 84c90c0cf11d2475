"""Text quality classifier based on learned subword embeddings.

Follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). Words, word bigrams
and character n-grams are hashed into an embedding table. A document is represented by the mean of
its feature embeddings, which a softmax layer maps to class probabilities. Case and punctuation are
preserved because they are strong signals of low-quality text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from trackloom.llm.batches import Chunks, sum_segments, text_slices
from trackloom.llm.corpus import sanitize_text
from trackloom.llm.subwords import (
    Features,
    hash_to_bucket,
    extract_hashed_features,
    occurrences,
    split_words,
)
from trackloom.llm.training_data import LabeledSample, draw_stratified_sample

_NGRAM_SIZES = (3, 4)
_BUCKET_BITS = 19
_SCORING_BYTES = 1 << 20
_TRAINING_BYTES = 1 << 18

# All repeated-word bigrams share one embedding, stored after the hash buckets, so the model
# learns word repetition once rather than separately for each word.
_REPEATED_WORD_BUCKET = 1 << _BUCKET_BITS


@dataclass(frozen=True)
class QualityModel:
    """Hashed feature embeddings and the two-class softmax layer applied to their mean."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rows_per_class: int = 2_500,
    bytes_per_class: int = 6_000_000,
    seed: int = 0,
) -> QualityModel:
    """Train a quality model on a stratified sample capped by rows and bytes per class.

    A ``label`` of 1 marks a ``doc_id`` as high quality. Classes are weighted equally. If either
    class has no examples, every text that contains words scores 0.5.
    """
    sample = draw_stratified_sample(docs, labels, rows_per_class, bytes_per_class, seed)
    return fit_embeddings(sample, seed=seed)


def quality(text: Column, model: QualityModel) -> Column:
    """Return the probability that a non-null text is high quality."""
    # The output layer is linear, so it can be applied to each embedding before mean pooling.
    feature_logits = model.embeddings @ model.output
    bias = model.bias

    @arrow_udf("double")
    def classify(texts: pa.Array) -> pa.Array:
        slices = text_slices(texts, _SCORING_BYTES)
        return pa.array(
            np.concatenate(
                [_predict_quality(texts[s], feature_logits, bias) for s in slices]
            )
        )

    return classify(text)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` column computed from ``text``, without a shuffle.

    Null texts and texts without words score 0, and long texts are not truncated. Rows are scored
    independently, so duplicates and nulls elsewhere have no effect. An existing ``score`` column
    is replaced. Empty input gives empty output.
    """
    return docs.withColumn("score", quality(sanitize_text(), model))


def fit_embeddings(
    sample: LabeledSample,
    *,
    dimensions: int = 8,
    steps: int = 20_000,
    learning_rate: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Fit the model by stochastic gradient descent, one text per step, alternating classes.

    The learning rate decays linearly to zero.
    """
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((_REPEATED_WORD_BUCKET + 1, dimensions), np.float32)
    output = rng.normal(size=(dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    examples_by_class: tuple[list, list] = [], []
    for label, example in zip(
        sample.labels, _iter_feature_frequencies(sample.texts), strict=True
    ):
        if len(example[0]):
            examples_by_class[label].append(example)

    for step in range(steps if all(examples_by_class) else 0):
        label = step % 2
        features, frequencies = examples_by_class[label][
            rng.integers(len(examples_by_class[label]))
        ]
        vectors = embeddings.take(features, axis=0)
        doc_embedding = frequencies @ vectors
        error = _softmax(doc_embedding @ output + bias)
        error[label] -= 1
        error *= learning_rate * (1 - step / steps)
        embeddings[features] = vectors - np.outer(frequencies, output @ error)
        output -= np.outer(doc_embedding, error)
        bias -= 0.01 * error
    return QualityModel(embeddings, output, bias)


def _iter_feature_frequencies(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct features and their relative frequencies."""
    for rows in text_slices(texts, _TRAINING_BYTES):
        words, word_features, bigrams = _extract_features(texts[rows])
        occurrence_features = occurrences(
            word_features, words.codes, len(words.distinct)
        )
        buckets_by_text = [
            np.split(group.bucket, np.searchsorted(group.word, words.text_bounds[1:-1]))
            for group in (occurrence_features, bigrams)
        ]
        for buckets in map(np.concatenate, zip(*buckets_by_text, strict=True)):
            features, counts = np.unique(buckets, return_counts=True)
            yield features, (counts / max(len(buckets), 1)).astype(np.float32)


def _predict_quality(
    texts: pa.Array, feature_logits: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    words, word_features, bigrams = _extract_features(texts)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        per_word = np.bincount(
            word_features.word, values[word_features.bucket], len(words.distinct)
        )
        per_occurrence = per_word.astype(np.float64)[words.codes]
        per_occurrence[bigrams.word] += values[bigrams.bucket]
        return sum_segments(per_occurrence, words.text_bounds)

    n_features = sum_per_text(np.broadcast_to(1.0, len(feature_logits)))
    logit_sums = np.stack([sum_per_text(column) for column in feature_logits.T], axis=1)
    scores = _softmax(logit_sums / np.maximum(n_features, 1)[:, None] + bias)[:, 1]
    return np.where(n_features > 0, scores, 0.0)


def _extract_features(texts: pa.Array) -> tuple[Chunks, Features, Features]:
    """Return the words, the features of each distinct word, and the bigrams by start position."""
    words = split_words(texts)
    word_features = extract_hashed_features(
        pc.utf8_trim_whitespace(words.distinct), _NGRAM_SIZES, _BUCKET_BITS
    )
    first_indices = np.flatnonzero(np.diff(word_features.word, prepend=-1))
    word_buckets = np.full(len(words.distinct), -1)
    word_buckets[word_features.word[first_indices]] = word_features.bucket[
        first_indices
    ]
    left = word_buckets[words.codes]
    right = np.append(left, -1)
    right[words.text_bounds] = -1
    bigram_starts = np.flatnonzero((left >= 0) & (right[1:] >= 0))
    left = left[bigram_starts]
    right = right[bigram_starts + 1]
    hashed = hash_to_bucket(((left << 32) | right).astype(np.uint64), _BUCKET_BITS)
    return (
        words,
        word_features,
        Features(bigram_starts, np.where(left == right, _REPEATED_WORD_BUCKET, hashed)),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
