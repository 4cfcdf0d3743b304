"""Minimal perfect hashing with a cascade of bit arrays (Limasset et al., 2017), using under four bits per key.

Each key sets a bit in the first level where it does not collide with another remaining key. Its slot is the rank of
that bit, i.e. the number of set bits before it.
"""

from typing import NamedTuple

import numpy as np

WORD_BITS = 64
# Bits allocated per remaining key at each level, so about 60% of the keys are placed without a collision.
BITS_PER_KEY = 2
# SplitMix64 generator constants.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
SECOND_MULTIPLIER = 0x94D049BB133111EB


class PerfectHash(NamedTuple):
    """A minimal perfect hash. ``words`` concatenates all levels' bit arrays; ``level_words`` holds their word counts."""

    words: np.ndarray
    level_words: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a hash that maps the n distinct 64-bit ``keys``, given in any order, onto slots 0 to n - 1."""
        keys = np.unique(keys)
        levels = [np.empty(0, np.uint64)]
        while len(keys):
            n_words = -(-BITS_PER_KEY * len(keys) // WORD_BITS)
            bit_positions = _hash_to_bit_positions(keys, len(levels), n_words)
            has_single_key = (
                np.bincount(bit_positions, minlength=n_words * WORD_BITS) == 1
            )
            levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
            keys = keys[~has_single_key[bit_positions]]
        return cls(
            np.concatenate(levels), np.array(list(map(len, levels[1:])), np.int64)
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key gets -1 or another key's slot, so callers must verify the stored key."""
        popcounts = np.bitwise_count(self.words).astype(np.int64)
        word_ranks = np.cumsum(popcounts) - popcounts
        key_slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, n_words in enumerate(self.level_words.tolist(), start=1):
            word_index, bit_index = np.divmod(
                _hash_to_bit_positions(keys[pending], level, n_words)
                + word_offset * WORD_BITS,
                WORD_BITS,
            )
            prefix_bits = self.words[word_index] << (WORD_BITS - 1 - bit_index).astype(
                np.uint64
            )
            is_set = prefix_bits >> (WORD_BITS - 1) == 1
            key_slots[pending[is_set]] = (
                word_ranks[word_index] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
            word_offset = word_offset + n_words
        return key_slots


def _hash_to_bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    hashes = keys.astype(np.uint64) + np.uint64(level * GOLDEN_GAMMA % 2**64)
    hashes = (hashes ^ hashes >> 30) * np.uint64(FIRST_MULTIPLIER)
    hashes = (hashes ^ hashes >> 27) * np.uint64(SECOND_MULTIPLIER)
    return ((hashes ^ hashes >> 31) % np.uint64(n_words * WORD_BITS)).astype(np.int64)
