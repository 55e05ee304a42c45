"""Bit-sliced Hamming distance search that compares 64 fingerprints at a time."""

from __future__ import annotations

import numpy as np

from dockledger.llm.arrays import concat_ranges

BITS = 64
LANES = 64
_PLANES_PER_CHECK = 8
_ALL_LANES = np.uint64(2**LANES - 1)
_FIRST_LANES = np.array([2**count - 1 for count in range(LANES + 1)], np.uint64)


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack the bits along the last axis into 64-bit words, least significant bit first."""
    return np.ascontiguousarray(np.packbits(bits, axis=-1, bitorder="little")).view(
        "<u8"
    )[..., 0]


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Return bit planes: ``planes[b, k]`` holds bit ``b`` of the 64 fingerprints in block ``k``, one per lane."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return pack_bits(unpack_bits(padded).reshape(-1, LANES, BITS).transpose(2, 0, 1))


def _carry_save_add(
    counters: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add two bit planes to vertical counters with a carry-save adder, and return the lanes that overflow."""
    partial_sum = left ^ right
    carry = (left & right) | (counters[0] & partial_sum)
    counters[0] ^= partial_sum
    for counter_plane in counters[1:]:
        counter_plane ^= carry
        carry &= ~counter_plane
    return carry


def find_close_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all ``i`` and ``j`` with ``starts[i] <= j < i`` whose fingerprints differ in at most ``radius`` bits.

    Each fingerprint probes the blocks in its range. The counters are initialized to overflow as soon as the
    Hamming distance exceeds the radius, and a block is pruned once all its lanes have overflowed.
    """
    planes = bit_planes(fingerprints)
    indices = np.arange(len(fingerprints))
    block_counts = np.where(
        starts < indices, (indices - 1) // LANES - starts // LANES + 1, 0
    )
    probes, blocks = np.repeat(indices, block_counts), concat_ranges(
        starts // LANES, block_counts
    )
    below_probe, below_start = (
        _FIRST_LANES[np.clip(i - blocks * LANES, 0, LANES)]
        for i in (probes, starts[probes])
    )
    active_lanes = below_probe & ~below_start

    counter_bits = max(1, radius.bit_length())
    initial_count = 2**counter_bits - 1 - radius
    counters = np.zeros((counter_bits, len(probes)), np.uint64)
    counters[[i for i in range(counter_bits) if initial_count >> i & 1]] = _ALL_LANES
    for start_bit in range(0, BITS, _PLANES_PER_CHECK):
        probe_fingerprints = fingerprints[probes]
        for bit in range(start_bit, start_bit + _PLANES_PER_CHECK, 2):
            differences = (
                planes[b, blocks] ^ ((probe_fingerprints >> b & 1) * _ALL_LANES)
                for b in (bit, bit + 1)
            )
            active_lanes &= ~_carry_save_add(counters, *differences)
        is_active = active_lanes != 0
        probes, blocks, active_lanes, counters = (
            probes[is_active],
            blocks[is_active],
            active_lanes[is_active],
            counters[:, is_active],
        )
    match_indices, lanes = np.nonzero(unpack_bits(active_lanes))
    return probes[match_indices], blocks[match_indices] * LANES + lanes
