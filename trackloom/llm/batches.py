"""Vectorized operations on Arrow text batches that avoid creating a Python object per word.

Texts are split into roughly word-sized chunks, which are dictionary-encoded. Expensive operations,
such as tokenization or n-gram hashing, then run once per distinct chunk.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Chunks(NamedTuple):
    """Texts split into consecutive, dictionary-encoded chunks."""

    distinct: pa.Array
    codes: np.ndarray  # index of each chunk in ``distinct``
    text_bounds: (
        np.ndarray
    )  # text i consists of chunks text_bounds[i]:text_bounds[i + 1]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def batch_segments(offsets: np.ndarray, batch_size: int) -> Iterator[tuple[int, int]]:
    """Return segment ranges, each with up to ``batch_size`` elements plus its last segment."""
    batch_starts = np.flatnonzero(np.diff(offsets[:-1] // batch_size, prepend=-1))
    return pairwise([*batch_starts.tolist(), len(offsets) - 1])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of non-null texts, and each text's offsets."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def text_slices(texts: pa.Array, n_bytes: int = 4 << 20) -> Iterator[slice]:
    """Return slices of about ``n_bytes`` to limit intermediate array sizes. No text is split."""
    return (slice(*bounds) for bounds in batch_segments(text_bytes(texts)[1], n_bytes))


def split_texts(
    data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
) -> Chunks:
    """Split the output of ``text_bytes`` at the start of each text and at ``split_points``.

    Split points must fall on UTF-8 character boundaries.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points] = is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    ).dictionary_encode()
    return Chunks(
        chunks.dictionary,
        chunks.indices.to_numpy(),
        np.searchsorted(chunk_offsets, offsets),
    )


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` along the first axis. Empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]))
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(
        values, offsets[non_empty], axis=0, dtype=np.float64
    )
    return sums


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap each segment of ``values`` as one Arrow binary value, without copying."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )
