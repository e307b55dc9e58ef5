"""Minimal perfect hashing of a fixed set of strings, using the hash-and-displace algorithm.

Keys are hashed into small buckets. For each bucket, largest first, displacements are tried until
all its keys map to free slots (Belazzougui, Botelho and Dietzfelbinger, 2009). The table has
exactly one slot per key, and a lookup takes a single probe.
"""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.arrays import splitmix64, string_hashes

_KEYS_PER_BUCKET = 2


class PerfectHash:
    def __init__(self, keys: pa.Array):
        hashes = string_hashes(keys)
        if len(np.unique(hashes)) < max(len(keys), 1):
            raise ValueError("A perfect hash needs one key or more, all different")
        self._keys = keys
        # A negative displacement is the bitwise complement of a singleton bucket's slot.
        self._displacements = np.zeros(len(keys) // _KEYS_PER_BUCKET + 1, np.int64)
        self._key_at = np.full(len(keys), -1, np.int32)

        bucket_ids = self._buckets(hashes)
        keys_by_bucket = np.argsort(bucket_ids, kind="stable")
        bucket_sizes = np.bincount(bucket_ids)[bucket_ids[keys_by_bucket]]
        for n_keys in range(bucket_sizes.max(), 1, -1):
            self._place(
                keys_by_bucket[bucket_sizes == n_keys].reshape(-1, n_keys), hashes
            )
        singleton_keys = keys_by_bucket[bucket_sizes == 1]
        free_slots = np.flatnonzero(self._key_at < 0)
        self._displacements[bucket_ids[singleton_keys]] = ~free_slots
        self._key_at[free_slots] = singleton_keys

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return the key index of each string, or -1 if it is not a key."""
        key_idx = self._key_at[self._slots(string_hashes(strings))]
        is_key = pc.equal(self._keys.take(key_idx), strings.cast(self._keys.type))
        return np.where(is_key.to_numpy(zero_copy_only=False), key_idx, -1)

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._displacements)).astype(np.int64)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        displacement = self._displacements[self._buckets(hashes)]
        displaced_slots = splitmix64(hashes + displacement.astype(np.uint64)) % len(
            self._key_at
        )
        return np.where(
            displacement < 0, ~displacement, displaced_slots.astype(np.int64)
        )

    def _place(self, buckets: np.ndarray, hashes: np.ndarray) -> None:
        """Assign slots to equal-sized buckets, each given as a row of key indices.

        Each displacement is tried on all remaining buckets at once.
        """
        for displacement in count():
            if not len(buckets):
                return
            self._displacements[self._buckets(hashes[buckets[:, 0]])] = displacement
            slots = self._slots(hashes[buckets])
            candidates = np.flatnonzero((self._key_at[slots] < 0).all(axis=1))
            trial_table = self._key_at.copy()
            trial_table[slots[candidates]] = buckets[candidates]
            collision_free = candidates[
                (trial_table[slots[candidates]] == buckets[candidates]).all(axis=1)
            ]
            self._key_at[slots[collision_free]] = buckets[collision_free]
            buckets = np.delete(buckets, collision_free, axis=0)
