"""A minimal perfect hash function for 128-bit keys, using about five bits per key.

The method is from Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017). Keys
that hash to a level's bit array without a collision set their bit, and colliding keys move to the next level.
A key's slot is the rank of its bit, i.e. the number of set bits before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from dockledger.llm.arrays import lengths_to_offsets, mix64

_BITS_PER_KEY = 2


def _positions(keys: np.ndarray, level: int, num_words: int) -> np.ndarray:
    hashes = mix64(keys[:, 0] ^ mix64(keys[:, 1] + np.uint64(level)))
    return (hashes % np.uint64(64 * num_words)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Per-level bit arrays stored as 64-bit words, with the number of set bits preceding each word."""

    levels: tuple[np.ndarray, ...]
    ranks: tuple[np.ndarray, ...]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a hash mapping n distinct keys, each a row of two uint64 values, to slots 0 to n - 1."""
        levels = []
        while len(keys):
            num_words = -(-_BITS_PER_KEY * len(keys) // 64)
            positions = _positions(keys, len(levels), num_words)
            has_single_key = np.bincount(positions, minlength=64 * num_words) == 1
            if not has_single_key.any() and len(np.unique(keys, axis=0)) < len(keys):
                raise ValueError("the keys of a perfect hash must be distinct")
            levels.append(np.packbits(has_single_key, bitorder="little").tobytes())
            keys = keys[~has_single_key[positions]]
        return cls.from_bytes(levels)

    @classmethod
    def from_bytes(cls, serialized_levels: list[bytes]) -> PerfectHash:
        """Rebuild the hash from its serialized bit arrays."""
        levels = [np.frombuffer(level, "<u8") for level in serialized_levels]
        ranks = []
        rank_offset = 0
        for level in levels:
            cumulative_counts = rank_offset + lengths_to_offsets(
                np.bitwise_count(level)
            )
            ranks.append(cumulative_counts[:-1].astype(np.uint32))
            rank_offset = cumulative_counts[-1]
        return cls(tuple(levels), tuple(ranks))

    def to_bytes(self) -> list[bytes]:
        """Serialize the bit arrays. Ranks are recomputed on load."""
        return [level.tobytes() for level in self.levels]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level_index, (level, ranks) in enumerate(zip(self.levels, self.ranks)):
            word, bit = np.divmod(
                _positions(keys[pending], level_index, len(level)), 64
            )
            bit_mask = np.uint64(1) << bit.astype(np.uint64)
            found = level[word] & bit_mask != 0
            slots[pending[found]] = (
                ranks[word] + np.bitwise_count(level[word] & (bit_mask - 1))
            )[found]
            pending = pending[~found]
        return slots
