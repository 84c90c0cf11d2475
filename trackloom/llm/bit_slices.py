"""Bit-sliced Hamming distance search that compares 64 fingerprints at a time.

Fingerprints are transposed into bit planes: word w of plane b holds bit b of the 64 fingerprints in
block w, one per *lane*. XOR with a probe's bit gives a mask of the lanes that differ at that bit. A
carry-save adder accumulates these masks, two at a time, into bit-sliced counters. The counters are
biased to overflow exactly when a distance exceeds the radius, and a block is pruned as soon as all
its lanes have overflowed.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from trackloom.llm.batches import (
    lengths_to_offsets,
    batch_segments,
    positions_within_segments,
)

_LANES = 64
_ALL_LANES_MASK = np.uint64(2**64 - 1)
_BLOCKS_PER_BATCH = 1 << 15


def find_hamming_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, bits: Sequence[int], radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index arrays of all pairs ``i < j < stops[i]`` within Hamming distance ``radius``.

    Only the bit positions in ``bits`` are compared.
    """
    planes = _to_bit_planes(fingerprints)
    starts = np.arange(len(fingerprints)) + 1
    n_blocks = np.where(starts < stops, (stops - 1) // _LANES - starts // _LANES + 1, 0)
    for start, stop in batch_segments(lengths_to_offsets(n_blocks), _BLOCKS_PER_BATCH):
        probe = np.repeat(np.arange(start, stop), n_blocks[start:stop])
        block = starts[probe] // _LANES + positions_within_segments(
            n_blocks[start:stop]
        )
        lane_masks = _lane_mask_from(starts[probe], block) & ~_lane_mask_from(
            stops[probe], block
        )
        matches, lanes = _find_lanes_within_radius(
            planes, block, fingerprints[probe], lane_masks, bits, radius
        )
        match_idx, lane = np.nonzero(_unpack_bits(lanes))
        yield probe[matches[match_idx]], block[matches[match_idx]] * _LANES + lane


def _find_lanes_within_radius(
    planes: np.ndarray,
    blocks: np.ndarray,
    probes: np.ndarray,
    lane_masks: np.ndarray,
    bits: Sequence[int],
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes and lane masks of probe-block pairs with a match within the radius."""
    counter_width = max(radius.bit_length(), 1)
    bias = 2**counter_width - 1 - radius
    counters = np.zeros((counter_width, len(blocks)), np.uint64)
    counters[[bool(bias >> digit & 1) for digit in range(counter_width)]] = (
        _ALL_LANES_MASK
    )
    active = np.arange(len(blocks))

    def get_diff_mask(i: int) -> np.ndarray | np.uint64:
        if i == len(bits):
            return np.uint64(0)
        return (
            planes[bits[i], blocks[active]]
            ^ ((probes[active] >> bits[i]) & 1) * _ALL_LANES_MASK
        )

    for i in range(0, len(bits), 2):
        diff_a = get_diff_mask(i)
        diff_b = get_diff_mask(i + 1)
        half_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (half_sum & counters[0])
        counters[0] ^= half_sum
        for digit in range(1, counter_width):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        keep_idx = np.flatnonzero(lane_masks)
        active, lane_masks, counters = (
            active[keep_idx],
            lane_masks[keep_idx],
            counters[:, keep_idx],
        )
        if not len(active):
            break
    return active, lane_masks


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % _LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _lane_mask_from(index: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Return a mask of the lanes in each block that hold fingerprints at or after ``index``."""
    lane = np.maximum(index - block * _LANES, 0).astype(np.uint64)
    return np.where(lane < _LANES, _ALL_LANES_MASK << lane % _LANES, np.uint64(0))
