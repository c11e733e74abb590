"""Nearest codewords of the binary Golay code, as approximate-match keys for fingerprint segments.

The code is perfect: each of the 2^23 words lies within three bits of exactly
one of its 4096 codewords. Two words at most two bits apart have a word halfway
between them, one bit from either, so they share the codeword of that word.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

LENGTH, CHECK_BITS = 23, 11
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def _remainder(word: int) -> int:
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the words' upper 12 and lower 11 bits, and the error pattern of each remainder."""
    upper = np.array([_remainder(v << CHECK_BITS) for v in range(1 << 12)], dtype=np.int64)
    lower = np.arange(1 << CHECK_BITS, dtype=np.int64)
    errors = np.zeros(1 << CHECK_BITS, dtype=np.int64)
    for weight in (1, 2, 3):
        for bits in combinations(range(LENGTH), weight):
            pattern = sum(1 << b for b in bits)
            errors[_remainder(pattern)] = pattern
    return upper, lower, errors


def codeword_index(words: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the codeword nearest to each 23-bit word."""
    upper, lower, errors = _tables()
    return (words ^ errors[upper[words >> CHECK_BITS] ^ lower[words & ((1 << CHECK_BITS) - 1)]]) >> CHECK_BITS
