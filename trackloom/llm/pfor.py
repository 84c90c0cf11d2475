"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers.

Based on Zukowski et al., "Super-Scalar RAM-CPU Cache Compression" (2006). Each block of 128 values
has this layout::

    base        4 bytes      the minimum value, which is subtracted from every value
    width       1 byte       bit width of the delta at the chosen percentile
    outliers    1 byte       number of deltas that exceed that width
    high_bytes  1 byte       bytes needed for the high bits of the largest outlier
    low bits    16 * width   low bits of all 128 deltas, least significant first
    exceptions               per outlier, its position (1 byte) and its high bits (high_bytes)

Integers are little-endian. Blocks of the same width are packed and unpacked together.
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from trackloom.llm.batches import lengths_to_offsets, positions_within_segments

BLOCK = 128

_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("outliers", "u1"), ("high_bytes", "u1")]
)
_BYTES_PER_BIT = BLOCK // 8


def encode_blocks(
    values: np.ndarray, percentile: float = 90
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and block offsets. The last block is padded with its last value."""
    if not len(values):
        return np.empty(0, np.uint8), np.empty(0, np.int64)
    blocks = np.pad(values, (0, -len(values) % BLOCK), mode="edge").reshape(-1, BLOCK)
    sorted_blocks = np.sort(blocks, axis=1)
    base = sorted_blocks[:, 0]
    width = _bit_length(
        sorted_blocks[:, max(math.ceil(BLOCK * percentile / 100), 1) - 1] - base
    )
    high_bytes = (_bit_length(sorted_blocks[:, -1] - base) - width + 7) // 8
    deltas = blocks - base[:, None]
    low_mask = ((1 << width) - 1).astype(np.uint32)[:, None]
    block_idx, position = np.divmod(np.flatnonzero(deltas > low_mask), BLOCK)
    outlier_counts = np.bincount(block_idx, minlength=len(blocks))

    offsets = lengths_to_offsets(
        _HEADER_DTYPE.itemsize
        + _BYTES_PER_BIT * width
        + outlier_counts * (1 + high_bytes)
    )
    data = np.empty(offsets[-1], np.uint8)
    starts = offsets[:-1]
    headers = np.rec.fromarrays(
        [base, width, outlier_counts, high_bytes], dtype=_HEADER_DTYPE
    )
    _sliding_windows(data, _HEADER_DTYPE.itemsize)[starts] = headers.view(
        np.uint8
    ).reshape(len(blocks), -1)
    for bits in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == bits)
        packed = _pack_bits(deltas[rows] & low_mask[rows], bits)
        _sliding_windows(data, _BYTES_PER_BIT * bits)[
            starts[rows] + _HEADER_DTYPE.itemsize
        ] = packed

    exception_offsets = _exception_starts(starts, headers)
    data[exception_offsets] = position
    high_bits = deltas[block_idx, position] >> width[block_idx]
    for byte in range(high_bytes.max()):
        has_byte = high_bytes[block_idx] > byte
        data[exception_offsets[has_byte] + 1 + byte] = (
            high_bits[has_byte] >> 8 * byte
        ) & 0xFF
    return data, starts


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the byte offsets in ``starts``, including any padding."""
    blocks = np.zeros((len(starts), BLOCK), np.uint32)
    if not len(starts):
        return blocks.ravel()
    headers = (
        _sliding_windows(data, _HEADER_DTYPE.itemsize)[starts]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    width = headers["width"].astype(np.uint32)
    for bits in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == bits)
        packed = _sliding_windows(data, _BYTES_PER_BIT * bits)[
            starts[rows] + _HEADER_DTYPE.itemsize
        ]
        blocks[rows] = _unpack_bits(packed, bits)

    exception_offsets = _exception_starts(starts, headers)
    block_idx = np.repeat(np.arange(len(starts)), headers["outliers"])
    high_bits = np.zeros(len(exception_offsets), np.uint32)
    for byte in range(headers["high_bytes"].max()):
        has_byte = headers["high_bytes"][block_idx] > byte
        high_bits[has_byte] |= (
            data[exception_offsets[has_byte] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    blocks[block_idx, data[exception_offsets]] |= high_bits << width[block_idx]
    return (blocks + headers["base"][:, None]).ravel()


def _exception_starts(starts: np.ndarray, headers: np.ndarray) -> np.ndarray:
    outlier_counts = headers["outliers"]
    section_starts = (
        starts
        + _HEADER_DTYPE.itemsize
        + _BYTES_PER_BIT * headers["width"].astype(np.int64)
    )
    stride = np.repeat(1 + headers["high_bytes"], outlier_counts)
    return (
        np.repeat(section_starts, outlier_counts)
        + positions_within_segments(outlier_counts) * stride
    )


def _pack_bits(blocks: np.ndarray, bits: int) -> np.ndarray:
    """Bit-pack each block using ``bits`` bits per value.

    Every 64 values fill exactly ``bits`` machine words, so each position has fixed shifts.
    """
    values_by_position = blocks.reshape(-1, 64).T.astype("<u8", order="C")
    words = np.zeros((bits, values_by_position.shape[1]), "<u8")
    for position, values in enumerate(values_by_position):
        word_idx, shift = divmod(position * bits, 64)
        words[word_idx] |= values << shift
        if shift + bits > 64:
            words[word_idx + 1] |= values >> (64 - shift)
    return words.T.ravel().view(np.uint8).reshape(len(blocks), -1)


def _unpack_bits(packed: np.ndarray, bits: int) -> np.ndarray:
    words = packed.view("<u8").reshape(-1, bits).T.copy()
    values_by_position = np.empty((64, words.shape[1]), np.uint32)
    for position in range(64):
        word_idx, shift = divmod(position * bits, 64)
        values = words[word_idx] >> shift
        if shift + bits > 64:
            values |= words[word_idx + 1] << (64 - shift)
        values_by_position[position] = values & ((1 << bits) - 1)
    return values_by_position.T.reshape(-1, BLOCK)


def _sliding_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Return a view in which row i is the ``size`` bytes starting at offset i."""
    return sliding_window_view(data, size, writeable=data.flags.writeable)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)
