"""A minimal perfect hash function over 64-bit keys, implemented as a cascade of bit arrays.

Each level hashes the remaining keys into an array with two bits per key. Keys without a collision
set their bit, and colliding keys move to the next level. A key's slot is the rank of its bit (the
number of set bits before it). This uses about 3.3 bits per key, and a lookup probes 1.6 levels on
average, regardless of the number of keys (Limasset et al., "Fast and scalable minimal perfect
hashing", 2017).
"""

from __future__ import annotations

import numpy as np

from plantroom.llm.support.arrays import mix64, lengths_to_offsets

_WORD_BITS = 64
_BITS_PER_KEY = 2


class PerfectHash:
    """Maps each of the n keys it was built from to a unique slot from 0 to n - 1."""

    def __init__(self, level_words: np.ndarray, words: np.ndarray) -> None:
        self._level_words = level_words.astype(np.int64)
        self._words = words
        self._set_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        if len(np.unique(keys)) != len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        levels: list[np.ndarray] = []
        while len(keys) or not levels:
            num_bits = (len(keys) * _BITS_PER_KEY // _WORD_BITS + 1) * _WORD_BITS
            bit_positions = _bit_position(keys, len(levels), num_bits)
            is_unique = np.bincount(bit_positions, minlength=num_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[bit_positions]]
        return cls(np.array([len(level) for level in levels]), np.concatenate(levels))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending_idx = np.arange(len(keys))
        level_offset = 0
        for level, num_words in enumerate(self._level_words.tolist()):
            word_idx, bit_idx = np.divmod(
                _bit_position(keys[pending_idx], level, num_words * _WORD_BITS),
                _WORD_BITS,
            )
            word_idx += level_offset
            bit_mask = np.uint64(1) << bit_idx.astype(np.uint64)
            is_set = self._words[word_idx] & bit_mask != 0
            rank = self._set_before[word_idx] + np.bitwise_count(
                self._words[word_idx] & (bit_mask - 1)
            )
            slots[pending_idx[is_set]] = rank[is_set]
            pending_idx = pending_idx[~is_set]
            level_offset = level_offset + num_words
            if not len(pending_idx):
                break
        return slots

    def to_bytes(self) -> bytes:
        """Serialize as 64-bit words: level count, word count per level, then the bit arrays."""
        header = np.array([len(self._level_words), *self._level_words], "<u8")
        return header.tobytes() + self._words.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        words = np.frombuffer(data, "<u8")
        return cls(*np.split(words[1:], [int(words[0])]))


def _bit_position(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (mix64(keys, level) % np.uint64(num_bits)).astype(np.int64)
