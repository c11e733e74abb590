"""Static binary-fuse filters: one byte per slot, about 1.2 slots per key, no false negatives.

See Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor Filters"
(2022). A key hashes to three slots in neighbouring segments; its fingerprint is
the xor of their bytes. Keys are peeled off in rounds, each round at once in
numpy.
"""

from __future__ import annotations

import math

import numpy as np

MAX_SEEDS = 100


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys.view(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 1) & (2**64 - 1))
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        h = (h ^ (h >> np.uint64(33))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


def _slots(hashes: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """Three slots per hash, one in each of three neighbouring segments; ``segment`` is a power of two."""
    first = (hashes >> np.uint64(40)) * np.uint64(segments) >> np.uint64(24)
    mask = np.uint64(segment - 1)
    inside = [(hashes >> np.uint64(shift)) & mask for shift in (0, 13, 26)]
    return np.stack([(first + np.uint64(k)) * np.uint64(segment) + x for k, x in enumerate(inside)]).astype(np.int64)


def _marks(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(32))).astype(np.uint8)


def build(keys: np.ndarray) -> tuple[int, int, bytes]:
    """Seed, segment length and slots of a filter over int64 ``keys``."""
    keys = np.unique(keys)
    n = len(keys)
    segment = 1 << min(13, max(2, math.floor(math.log(max(n, 2)) / math.log(3.33) + 2.25)))
    slack = max(1.125, 0.875 + 0.25 * math.log(1_000_000) / math.log(max(n, 2)))
    segments = max(1, math.ceil(n * slack / segment) - 2) + (2 if n < 1000 else 0)
    for seed in range(MAX_SEEDS):
        hashes = _mix(keys, seed)
        slots = _slots(hashes, segment, segments)
        size = (segments + 2) * segment
        count = np.bincount(slots.ravel(), minlength=size)
        members = np.zeros(size, dtype=np.int64)
        for row in slots:
            np.bitwise_xor.at(members, row, np.arange(n))
        rounds, peeled = [], 0
        while len(alone := np.flatnonzero(count == 1)):
            found, at = np.unique(members[alone], return_index=True)
            rounds.append((found, alone[at]))
            peeled += len(found)
            for row in slots[:, found]:
                np.subtract.at(count, row, 1)
                np.bitwise_xor.at(members, row, found)
        if peeled == n:
            table, marks = np.zeros(size, dtype=np.uint8), _marks(hashes)
            for found, free in reversed(rounds):
                a, b, c = table[slots[:, found]]
                table[free] = marks[found] ^ a ^ b ^ c
            return seed, segment, table.tobytes()
    raise RuntimeError(f"no seed of {MAX_SEEDS} gives a filter over {n} keys")


def contains(keys: np.ndarray, seed: int, segment: int, table: bytes) -> np.ndarray:
    """Whether each key may be among those the filter was built over; False is certain."""
    slots = np.frombuffer(table, dtype=np.uint8)
    hashes = _mix(keys, seed)
    a, b, c = slots[_slots(hashes, segment, len(slots) // segment - 2)]
    return (a ^ b ^ c) == _marks(hashes)
