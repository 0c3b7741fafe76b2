"""Static binary fuse filters: sets of 64-bit keys in about nine bits a key, without false negatives.

Each key has one place in each of three neighbouring segments; the exclusive or
of the bytes there is the key's fingerprint. One key in 256 that is not in the
set passes too.
"""

from __future__ import annotations

import numpy as np

from houselift.llm.words import mix


def _places(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    h = mix(keys + np.uint64(seed))
    first = (h >> np.uint64(32)) * np.uint64(segments - 2) >> np.uint64(32)
    within = np.stack([h, mix(h), mix(h + np.uint64(1))]) & np.uint64(segment - 1)
    return ((first + np.arange(3, dtype=np.uint64)[:, None]) * np.uint64(segment) + within).astype(np.int64), (h & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Seed, segment length and bytes of a filter that holds the keys."""
    keys = np.unique(keys.astype(np.uint64))
    n = max(len(keys), 2)
    segment = 2 ** min(18, int(np.log(n) / np.log(3.33) + 2.25))
    for seed in range(1, 200):
        # each failed try makes the table a little longer
        size = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n)) * (1 + seed / 50)
        segments = max(3, -(-int(size) // segment) + 2)
        places, prints = _places(keys, seed, segment, segments)
        slots = segments * segment
        n_at, xor_at = np.bincount(places.ravel(), minlength=slots), np.zeros(slots, np.int64)
        np.bitwise_xor.at(xor_at, places.ravel(), np.tile(np.arange(len(keys)), 3))
        # peel: a slot with a single key left is that key's own, and the key leaves its other slots
        order, left = [], len(keys)
        alone = np.flatnonzero(n_at == 1)
        while len(alone):
            keyed, which = np.unique(xor_at[alone], return_index=True)
            order.append((keyed, alone[which]))
            left -= len(keyed)
            gone = places[:, keyed].ravel()
            np.subtract.at(n_at, gone, 1)
            np.bitwise_xor.at(xor_at, gone, np.tile(keyed, 3))
            alone = np.unique(gone[n_at[gone] == 1])
        if not left:
            table = np.zeros(slots, np.uint8)
            for keyed, own in reversed(order):
                table[own] = 0
                table[own] = prints[keyed] ^ np.bitwise_xor.reduce(table[places[:, keyed]], axis=0)
            return seed, segment, table
    raise RuntimeError("no seed gives a filter")


def contains(keys: np.ndarray, seed: int, segment: int, table: np.ndarray) -> np.ndarray:
    """Marks the keys that may be in the set; False is certain."""
    places, prints = _places(keys.astype(np.uint64), seed, segment, len(table) // segment)
    return np.bitwise_xor.reduce(table[places], axis=0) == prints
