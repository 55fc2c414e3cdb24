"""A minimal perfect hash function over 64-bit keys, built with hash-and-displace.

Keys are hashed into buckets of two keys on average. Each bucket has a *pilot*: either a seed that
hashes its keys to free slots or, for a single-key bucket, the slot encoded as a negative number.
This maps n keys to exactly n slots using 16 bits per key, and each lookup reads one pilot.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from loanfold.llm.arrays import GOLDEN_GAMMA, mix64

PILOT_DTYPE = np.dtype("<i4")


def n_pilots(n_keys: int) -> int:
    return n_keys // 2 + 1


def assign_buckets(keys: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's bucket, which is also the index of its pilot."""
    return (mix64(keys) % n_pilots(n_keys)).astype(np.int64)


def slots(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot, given its pilot. An unknown key maps to another key's slot."""
    hashed_slots = mix64(keys + (pilots.astype(np.uint64) + 1) * GOLDEN_GAMMA) % n_keys
    return np.where(pilots < 0, ~pilots, hashed_slots.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots for distinct keys, trying each seed on all buckets of the same size at once."""
    n_keys = len(keys)
    if (np.diff(np.sort(keys)) == 0).any():
        raise ValueError("a perfect hash needs distinct keys")
    bucket = assign_buckets(keys, n_keys)
    bucket_size = np.bincount(bucket)[bucket]
    pilots = np.zeros(n_pilots(n_keys), PILOT_DTYPE)
    occupied = np.zeros(n_keys, bool)
    slot_owner = np.zeros(n_keys, np.int64)
    for size in range(bucket_size.max(initial=0), 1, -1):
        pending = np.flatnonzero(bucket_size == size)
        pending = pending[np.argsort(bucket[pending], kind="stable")].reshape(-1, size)
        for seed in count():
            candidates = slots(keys[pending], np.array([seed]), n_keys)
            slot_owner[candidates] = pending
            no_collision = (
                (slot_owner[candidates] == pending) & ~occupied[candidates]
            ).all(axis=1)
            occupied[candidates[no_collision]] = True
            pilots[bucket[pending[no_collision, 0]]] = seed
            if no_collision.all():
                break
            pending = pending[~no_collision]
    pilots[bucket[bucket_size == 1]] = ~np.flatnonzero(~occupied)
    return pilots
