"""Toxicity scoring with multiple-instance learning (Maron and Lozano-Pérez 1998; Viola et al. 2005).

A document is a bag of sentences, and is toxic if any of them is. A sentence's score is a logistic
function of its words and character n-grams, and a document's score is the noisy-or of its sentence
scores, ``1 - prod(1 - p)``. Only documents have labels. Maximizing their likelihood attributes the
toxicity to individual sentences, which lets the model locate them.

Weights are non-negative, so polite text cannot offset an insult. They are also sparse, so a long
clean document does not accumulate a high score.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from trackloom.llm.batches import (
    Chunks,
    lengths_to_offsets,
    positions_within_segments,
    sum_segments,
    text_slices,
)
from trackloom.llm.corpus import sanitize_text
from trackloom.llm.subwords import (
    Features,
    extract_hashed_features,
    occurrences,
    split_words,
)
from trackloom.llm.training_data import LabeledSample, draw_stratified_sample

# Longer runs of words without a sentence terminator are split into several sentences.
MAX_SENTENCE_WORDS = 64

_SENTENCE_END_PATTERN = r"""[.!?…。！？]["'’”»)\]]*\s*$|[\n\r]"""
_NON_ALPHANUMERIC_PATTERN = r"[^\pL\pN\pM]+"
_NGRAM_SIZES = (4, 5, 6)
_BUCKET_BITS = 31
_SLICE_BYTES = 1 << 20

# A sentence with no toxic features starts with odds of about one in 20,000.
_INITIAL_BIAS = -10.0

_PREDICTION_SCHEMA = (
    "score DOUBLE, sentences ARRAY<STRUCT<start BIGINT, end BIGINT, score DOUBLE>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """The selected features' hash buckets in ascending order, their weights, and the bias."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


class _SentenceBags(NamedTuple):
    """Texts as bags of sentences. ``feature[i]`` occurs in ``sentence[i]``."""

    sentence: np.ndarray
    feature: np.ndarray
    text_bounds: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rows_per_class: int = 5_000,
    bytes_per_class: int = 12_000_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on a sample capped by rows and bytes. A ``label`` of 1 marks a toxic ``doc_id``.

    If either class has no examples, no features are selected and the model scores every text 0.
    """
    return fit_noisy_or(
        draw_stratified_sample(docs, labels, rows_per_class, bytes_per_class, seed)
    )


def toxicity(
    text: Column, model: ToxicityModel, sentence_threshold: float = 0.5
) -> Column:
    """Return a non-null text's ``score`` and the ``sentences`` scoring at or above the threshold.

    Each sentence has ``start`` and exclusive ``end`` offsets in code points, and its own ``score``.
    """

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_batch(texts: pa.Array) -> pa.Array:
        slices = text_slices(texts, _SLICE_BYTES)
        return pa.concat_arrays(
            [
                _predict_toxicity(texts[rows], model, sentence_threshold)
                for rows in slices
            ]
        )

    return predict_batch(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the ``score`` of each ``text`` and its flagged ``sentences``, without a shuffle.

    Null or empty texts score 0, and long texts are not truncated. Rows are scored independently, so
    duplicates and nulls elsewhere have no effect. Existing ``score`` and ``sentences`` columns are
    replaced. Empty input gives an empty result.
    """
    prediction = toxicity(sanitize_text(), model)
    return docs.withColumns(
        {"score": prediction["score"], "sentences": prediction["sentences"]}
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below the threshold, with columns unchanged."""
    return docs.filter(toxicity(sanitize_text(), model)["score"] < threshold)


def fit_noisy_or(
    sample: LabeledSample,
    *,
    max_features: int = 20_000,
    steps: int = 150,
    learning_rate: float = 0.15,
    sparsity: float = 0.01,
) -> ToxicityModel:
    """Maximize the likelihood of the labels using Adam, with an L1 penalty of ``sparsity``."""
    buckets, weights = _select_toxic_features(sample, max_features)
    if not len(buckets):
        return ToxicityModel(buckets, weights, -np.inf)
    bags = _build_training_bags(sample.texts, buckets)
    parameters = np.append(weights, _INITIAL_BIAS)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, steps + 1):
        gradient = _compute_gradient(bags, sample.labels, parameters)
        gradient[:-1] += sparsity
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.999**step)) + 0.1
        parameters -= learning_rate * first_moment / (1 - 0.9**step) / scale
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    nonzero_idx = np.flatnonzero(parameters[:-1])
    return ToxicityModel(
        buckets[nonzero_idx], parameters[nonzero_idx], float(parameters[-1])
    )


def _compute_gradient(
    bags: _SentenceBags, labels: np.ndarray, parameters: np.ndarray
) -> np.ndarray:
    """Compute the negative log-likelihood gradient with respect to the weights, then the bias."""
    logits = _compute_logits(bags, parameters[:-1], parameters[-1])
    hazard = _cumulative_hazard(bags, logits).clip(1e-12, 50)
    hazard_grad = np.where(labels == 1, -1 / np.expm1(hazard), 1.0)
    logit_grad = np.repeat(hazard_grad, np.diff(bags.text_bounds)) * _sigmoid(logits)
    weight_grad = np.bincount(
        bags.feature, logit_grad[bags.sentence], len(parameters) - 1
    )
    return np.append(weight_grad, logit_grad.sum())


def _compute_logits(
    bags: _SentenceBags, weights: np.ndarray, bias: float
) -> np.ndarray:
    return bias + np.bincount(
        bags.sentence, weights[bags.feature], bags.text_bounds[-1]
    )


def _cumulative_hazard(bags: _SentenceBags, logits: np.ndarray) -> np.ndarray:
    """Return each text's negative log-probability that none of its sentences is toxic."""
    return sum_segments(np.logaddexp(0, logits), bags.text_bounds)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _select_toxic_features(
    sample: LabeledSample, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that are overrepresented in toxic texts, and their initial weights.

    A feature must be several times as frequent in toxic texts and pass a likelihood-ratio test
    adjusted for multiple comparisons. It is counted once per text and distinct word.
    """
    buckets, counts = _count_features(sample)
    clean, toxic = counts
    if not (clean.any() and toxic.any()):
        return buckets[:0], np.empty(0)
    toxic_share = toxic.sum() / counts.sum()
    critical_value = 0.8 * np.log(len(buckets))
    # Most features are too rare to be significant, even if they never occur in clean texts.
    is_candidate = -toxic * np.log(toxic_share) > critical_value
    buckets = buckets[is_candidate]
    counts = counts[:, is_candidate]
    clean, toxic = counts
    expected = np.outer([1 - toxic_share, toxic_share], clean + toxic)
    test_statistic = (counts * np.log(np.maximum(counts, 1e-9) / expected)).sum(axis=0)
    log_ratio = np.log((toxic / toxic_share + 1) / (clean / (1 - toxic_share) + 1))
    significant = np.flatnonzero(
        (log_ratio > np.log(4)) & (test_statistic > critical_value)
    )
    selected = np.sort(
        significant[
            np.argsort(-test_statistic[significant], kind="stable")[:max_features]
        ]
    )
    return buckets[selected], log_ratio[selected]


def _count_features(sample: LabeledSample) -> tuple[np.ndarray, np.ndarray]:
    """Return all feature buckets in ascending order, and their counts in clean and toxic texts."""
    buckets = np.empty(0, np.int32)
    counts = np.empty((2, 0), np.int32)
    for rows in text_slices(sample.texts, _SLICE_BYTES):
        words = split_words(sample.texts[rows])
        normalized = _normalize_words(words.distinct).dictionary_encode()
        n_words = max(len(normalized.dictionary), 1)
        text_idx = np.repeat(
            np.arange(rows.start, rows.stop), np.diff(words.text_bounds)
        )
        text_word_pairs = np.unique(
            text_idx * n_words + normalized.indices.to_numpy()[words.codes]
        )
        text_idx, word_idx = np.divmod(text_word_pairs, n_words)
        word_counts = np.bincount(
            sample.labels[text_idx] * n_words + word_idx, minlength=2 * n_words
        )
        features = extract_hashed_features(
            normalized.dictionary, _NGRAM_SIZES, _BUCKET_BITS
        )
        slice_buckets, codes = np.unique(features.bucket, return_inverse=True)
        insert_positions = np.searchsorted(buckets, slice_buckets)
        is_new = insert_positions == np.searchsorted(
            buckets, slice_buckets, side="right"
        )
        buckets = np.insert(buckets, insert_positions[is_new], slice_buckets[is_new])
        counts = np.insert(counts, insert_positions[is_new], 0, axis=1)
        slice_counts = [
            np.bincount(codes, row[features.word]) for row in word_counts.reshape(2, -1)
        ]
        counts[:, np.searchsorted(buckets, slice_buckets)] += np.array(
            slice_counts, np.int32
        )
    return buckets, counts


def _build_training_bags(texts: pa.Array, buckets: np.ndarray) -> _SentenceBags:
    parts = []
    for rows in text_slices(texts, _SLICE_BYTES):
        words = split_words(texts[rows])
        parts.append(_build_bags(words, _find_sentence_bounds(words), buckets))
    sentence_offsets = lengths_to_offsets([part.text_bounds[-1] for part in parts])
    return _SentenceBags(
        np.concatenate(
            [part.sentence + sentence_offsets[i] for i, part in enumerate(parts)]
        ),
        np.concatenate([part.feature for part in parts]),
        lengths_to_offsets(
            np.concatenate([np.diff(part.text_bounds) for part in parts])
        ),
    )


def _build_bags(
    words: Chunks, sentence_bounds: np.ndarray, buckets: np.ndarray
) -> _SentenceBags:
    """Build sentence bags using only the features in ``buckets``, deduplicated per sentence."""
    features = extract_hashed_features(
        _normalize_words(words.distinct), _NGRAM_SIZES, _BUCKET_BITS
    )
    bucket_idx = (
        pc.index_in(features.bucket, pa.array(buckets)).fill_null(-1).to_numpy()
    )
    matched_features = Features(
        features.word[bucket_idx >= 0], bucket_idx[bucket_idx >= 0]
    )
    word_idx, feature_idx = occurrences(
        matched_features, words.codes, len(words.distinct)
    )
    sentence_idx = np.searchsorted(sentence_bounds, word_idx, side="right") - 1
    pairs = np.unique(sentence_idx * len(buckets) + feature_idx)
    return _SentenceBags(
        *np.divmod(pairs, len(buckets)),
        np.searchsorted(sentence_bounds, words.text_bounds),
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words, replace each run of non-alphanumeric characters with a space, and trim."""
    return pc.utf8_trim(
        pc.replace_substring_regex(
            pc.utf8_lower(words), _NON_ALPHANUMERIC_PATTERN, " "
        ),
        " ",
    )


def _find_sentence_bounds(words: Chunks) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    ends_sentence = pc.match_substring_regex(
        words.distinct, _SENTENCE_END_PATTERN
    ).to_numpy(zero_copy_only=False)
    boundaries = np.union1d(
        words.text_bounds, np.flatnonzero(ends_sentence[words.codes]) + 1
    )
    starts = np.flatnonzero(
        positions_within_segments(np.diff(boundaries)) % MAX_SENTENCE_WORDS == 0
    )
    return np.append(starts, len(words.codes))


def _predict_toxicity(
    texts: pa.Array, model: ToxicityModel, sentence_threshold: float
) -> pa.Array:
    words = split_words(texts)
    sentence_bounds = _find_sentence_bounds(words)
    bags = _build_bags(words, sentence_bounds, model.buckets)
    logits = _compute_logits(bags, model.weights, model.bias)
    # The bias models toxicity that the features miss. It is not evidence about this text, so
    # sentences with no matching features score 0.
    logits[logits == model.bias] = -np.inf
    scores = _sigmoid(logits)

    flagged = np.flatnonzero(scores >= sentence_threshold)
    text_idx = np.searchsorted(bags.text_bounds, flagged, side="right") - 1
    word_starts = lengths_to_offsets(
        pc.utf8_length(words.distinct).to_numpy()[words.codes]
    )
    first_word = sentence_bounds[flagged]
    last_word = sentence_bounds[flagged + 1] - 1
    last_length = pc.utf8_length(
        pc.utf8_rtrim_whitespace(words.distinct.take(words.codes[last_word]))
    )
    text_start = word_starts[words.text_bounds[text_idx]]
    spans = pa.StructArray.from_arrays(
        [
            word_starts[first_word] - text_start,
            word_starts[last_word] + last_length - text_start,
            scores[flagged],
        ],
        ["start", "end", "score"],
    )
    sentences = pa.ListArray.from_arrays(
        np.searchsorted(flagged, bags.text_bounds), spans
    )
    return pa.StructArray.from_arrays(
        [1 - np.exp(-_cumulative_hazard(bags, logits)), sentences],
        ["score", "sentences"],
    )
