"""Word splitting and feature hashing for the text classifiers.

A word's features are the word itself and its character n-grams, padded with a space on each side.
N-grams let a model generalize to unseen inflections and spellings.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackloom.llm.batches import (
    Chunks,
    lengths_to_offsets,
    split_texts,
    positions_within_segments,
    text_bytes,
)

# The golden-ratio increment and a mixing multiplier of the SplitMix64 generator.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class Features(NamedTuple):
    """Parallel arrays: feature occurrence i has word index ``word[i]`` and hash ``bucket[i]``."""

    word: np.ndarray
    bucket: np.ndarray


def split_words(texts: pa.Array) -> Chunks:
    """Split non-null texts before each word, keeping trailing whitespace in each chunk."""
    data, offsets = text_bytes(texts)
    is_space = data <= ord(" ")
    return split_texts(data, offsets, np.flatnonzero(is_space[:-1] & ~is_space[1:]) + 1)


def extract_hashed_features(
    words: pa.Array, ngram_sizes: Sequence[int], bucket_bits: int
) -> Features:
    """Return the hashed features of all non-empty words, in word order."""
    lengths = pc.utf8_length(words).to_numpy() + 2
    padded = f" {'  '.join(words.to_pylist())} " if len(words) else ""
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
    starts = lengths_to_offsets(lengths)[:-1]
    positions = positions_within_segments(lengths)
    remaining_chars = np.repeat(lengths, lengths) - positions

    # One row per character, holding the hashes of the word (if any) and n-grams that start there.
    hashes = np.zeros((len(code_points), 1 + len(ngram_sizes)), np.uint64)
    is_valid = np.zeros(hashes.shape, bool)
    powers = np.cumprod(np.full(lengths.max(initial=0), _HASH_MULTIPLIER))
    hashes[starts, 0] = np.add.reduceat(code_points * powers[positions], starts)
    is_valid[starts, 0] = lengths > 2
    rolling_hash = np.zeros_like(code_points)
    for size in range(1, max(ngram_sizes, default=0) + 1):
        rolling_hash = rolling_hash * _HASH_BASE + np.roll(code_points, 1 - size)
        if size in ngram_sizes:
            column = 1 + ngram_sizes.index(size)
            hashes[:, column], is_valid[:, column] = (
                rolling_hash,
                remaining_chars >= size,
            )
    flat_indices = np.flatnonzero(is_valid)
    word_indices = np.repeat(np.arange(len(words), dtype=np.int32), lengths)[
        flat_indices // is_valid.shape[1]
    ]
    return Features(
        word_indices, hash_to_bucket(hashes.ravel()[flat_indices], bucket_bits)
    )


def hash_to_bucket(hashes: np.ndarray, bucket_bits: int) -> np.ndarray:
    """Map unsigned 64-bit values uniformly to ``2 ** bucket_bits`` buckets."""
    return (
        ((hashes ^ (hashes >> 31)) * _HASH_MULTIPLIER) >> (64 - bucket_bits)
    ).astype(np.int32)


def occurrences(features: Features, codes: np.ndarray, n_words: int) -> Features:
    """Expand the features of distinct words to every occurrence, using dictionary ``codes``."""
    counts = np.bincount(features.word, minlength=n_words)
    positions = np.flatnonzero(counts[codes])
    repeats = counts[codes[positions]]
    rows = np.repeat(
        lengths_to_offsets(counts)[codes[positions]], repeats
    ) + positions_within_segments(repeats)
    return Features(np.repeat(positions, repeats), features.bucket[rows])
